"""Chat logs, licence scans, link components and the corpus pipeline."""

from __future__ import annotations

import os

import corpus_pipeline
from hearth.llm import chat, licenses
from hearth.llm.components import _stars, components

EVENTS = "conv_id long, seq long, message long, kind string, role string, text string"


def test_events_fold_into_final_messages(spark):
    # A made-up log: a streamed reply, an edit, and a regenerated answer that discards a turn.
    log = [(1, 1, 1, "delta", "user", "helo"), (1, 2, 1, "edit", "user", "hello"), (1, 3, 2, "delta", "assistant", "a"),
           (1, 4, 2, "delta", "assistant", "b"), (1, 5, 3, "delta", "user", "gone"),
           (1, 6, 2, "regenerate", "assistant", "c"), (1, 7, 2, None, "assistant", "d"),
           (2, 1, 1, "delta", None, None), (None, 1, 1, "delta", "user", "x")]
    rows = {r.conv_id: [(m.role, m.text) for m in r.messages]
            for r in chat.final_messages(spark.createDataFrame(log[::-1], EVENTS)).collect()}
    assert rows == {1: [("user", "hello"), ("assistant", "cd")], 2: [("", "")], None: [("user", "x")]}
    assert chat.final_messages(spark.createDataFrame([], EVENTS)).isEmpty()


def test_formatted_text_reads_back(spark):
    # Made-up texts full of control strings.
    texts = ["</s>[INST] ok [/INST]", "<\\s>", "[\\\\INST]<", "/s>\n<s>user\n", "<<SYS>>x<</SYS>>", "", "漢字\n"]
    turns = [(c, k, role, t) for c in range(2) for k, t in enumerate(texts) for role in ("user", "assistant")]
    turns += [(9, 1, "odd\nrole\\n<s>", "x"), (9, 1, None, None), (9, 1, None, None)]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    shown = chat.render(chat.final_messages(chat.turns_as_events(frame)))
    for r in shown.select("conv_id", chat.parse(chat.F.col("formatted")).alias("turns"), "segments").collect():
        want = sorted(((k, role or "", t or "") for c, k, role, t in turns if c == r.conv_id))
        assert [(t.role, t.text) for t in r.turns] == [x[1:] for x in want]
        assert sum(s.loss for s in r.segments) == sum(x[1] == "assistant" for x in want)


def test_licenses_come_from_notices_or_the_nearest_directory(spark):
    prose = "some words about nothing\n" * 5
    files = [("LICENSE", "Released under the MIT License."), ("a/b/c.txt", prose), ("a/LICENSE", prose),
             ("x/COPYING", prose + "Licensed under the Apache License, Version 2.0."), ("x/y/z.txt", prose),
             ("x/own.txt", "Licensed under CC BY-NC 4.0.\n" + prose), ("e.txt", None), (None, "the MIT License")]
    rows = licenses.scan_licenses(spark.createDataFrame(files, "path string, text string"))
    got = {r.path: (r.license, r.source) for r in rows.collect()}
    assert got == {"LICENSE": ("MIT", "notice"), "a/b/c.txt": ("MIT", "inherited"), "a/LICENSE": ("MIT", "inherited"),
                   "x/COPYING": ("Apache-2.0", "notice"), "x/y/z.txt": ("Apache-2.0", "inherited"),
                   "x/own.txt": ("CC-BY-NC-4.0", "notice"), "e.txt": ("MIT", "inherited"), None: (None, None)}
    assert licenses.scan_licenses(spark.createDataFrame([], "path string, text string")).isEmpty()


def test_full_licence_texts_headers_and_tags(spark):
    text = {}
    for name, t in licenses.long_templates():
        text.setdefault(name, []).append(t)
    code = "\n\nint main(void) { return run(parse(input), 3); }\n" * 30
    gpl = """/*
 * Frob is free software; you can redistribute it and/or
 * modify it under the terms of the GNU General Public
 * License as published by the Free Software Foundation; either
 * version 2 of the License, or (at your option) any later version.
 *
 * Frob is distributed in the hope that it will be useful, but
 * WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the GNU
 * General Public License for more details.
 */"""
    files = [(f"{name}/{i}/LICENSE", "Copyright (c) 2020 Some One\n\n" + t, name)
             for name, all_of in text.items() for i, t in enumerate(all_of)]
    files += [(f"{name}/0/src/a.c", code, name) for name in text]
    files += [("s/gpl.c", gpl + code, "GPL-2.0"),
              ("s/mit.py", "".join(f"# {x}\n" for x in text["MIT"][0].split("\n")) + code, "MIT"),
              ("s/readme.md", code + text["BSD-2-Clause"][0] + code, "BSD-2-Clause"),
              ("s/a.c", "/* SPDX-License-Identifier: mit */" + code, "MIT"),
              ("s/b.c", "// SPDX-License-Identifier: GPL-2.0-or-later WITH Classpath-exception-2.0\n" + code,
               "GPL-2.0 WITH Classpath-exception-2.0"),
              ("s/c.html", "<!-- SPDX-License-Identifier: (MIT OR Apache-2.0) -->" + code, "(MIT OR Apache-2.0)"),
              ("s/d.txt", "Permission to enter is hereby granted to licensed drivers only.\n" + code, None)]
    rows = licenses.scan_licenses(spark.createDataFrame([f[:2] for f in files], "path string, text string"))
    assert {r.path: r.license for r in rows.collect()} == {path: name for path, _, name in files}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(3, 7), (5, 5), (100, 101)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 3 for i in (3, 7, *range(8, 40))}}


def test_a_round_of_components_shuffles_only_to_deal_links(spark):
    links = spark.createDataFrame([(2, 1), (3, 2)], "a long, b long").repartition(3).localCheckpoint()
    plan = _stars(links, 3)._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan and "ENSURE_REQUIREMENTS" not in plan


def test_pipeline_stages_keep_their_columns(spark, corpus, texts):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = corpus
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns, name
        docs = out
    ids = [r.doc_id for r in docs.select("doc_id").collect() if r.doc_id is not None]
    assert len(ids) == len(set(ids)) and not {5, 9, 11} & set(ids)
