"""Separator search against a plain loop, with blocks far smaller than documents."""

from __future__ import annotations

import os
import re

import numpy as np

from sessionkit.llm.separators import count_tokens

END = 9


def brute(ids):
    rows, start = [], 0
    for i, x in enumerate(ids):
        if x == END:
            rows.append((len(rows), start, i - start + 1, True))
            start = i + 1
    return rows + ([(len(rows), start, len(ids) - start, False)] if start < len(ids) else [])


def test_counts_equal_a_loop(spark, scratch):
    rng = np.random.default_rng(4)
    files = {"a": [], "b": [END], "c": [1] * 50, "d": [END, END, 1], "e": [1] * 8 + [END], "f": [1] * 7 + [END],
             "g": rng.choice([1, 2, END], 300, p=[0.5, 0.45, 0.05]).tolist(), "h": [1] * 40 + [END] + [2] * 33 + [END]}
    for name, ids in files.items():
        np.array(ids, "<u2").tofile(os.path.join(scratch, name))
    got = sorted((r.file[-1], r.document, r.start, r.n_tokens, r.ended) for r in count_tokens(spark, scratch, END, block_bytes=16).collect())
    assert got == sorted((name, *row) for name, ids in files.items() for row in brute(ids))


def test_the_scan_of_a_file_carries_no_arrays(spark, scratch, capsys):
    np.array([1, END] * 50, "<u2").tofile(os.path.join(scratch, "a"))
    count_tokens(spark, scratch, END, block_bytes=16).explain("formatted")
    scans = re.findall(r"\(\d+\) Window\n(?:Input|Arguments).*", capsys.readouterr().out)
    assert scans and not any(re.search(r"\bends#", scan) for scan in scans)
