"""Parameters and expression dependencies against plain-Python versions."""

from __future__ import annotations

import os
import re

import pytest
from embedsql.plans import jobs

FOLDERS = ["sf0.001", "odd", "sf0.01"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def _param(text, name):
    for line in text.removeprefix("\ufeff").split("\n"):
        if line.startswith(f"expression {name} = "):
            m = re.search(r'"((?:[^"]|"")*)"', line)
            return None if m is None else m.group(1).replace('""', '"')
    return None


def _closure(text):
    blocks = []
    for line in text.removeprefix("\ufeff").split("\n"):
        if re.match(r"expression[ \t]", line):
            blocks.append([line])
        elif blocks:
            blocks[-1].append(line)
    exprs = {}
    for b in blocks:
        block = "\n".join(b)
        m = re.match(r"expression[ \t]+('(?:[^']|'')*'|[^ \n]+)", block)
        raw = m.group(1)
        name = raw[1:-1].replace("''", "'") if len(raw) >= 2 and raw[0] == raw[-1] == "'" else raw
        body = re.sub(r'"[^"]*"?', " ", block[m.end():])
        exprs.setdefault(name, (body, "IsParameterQuery=true" in b[0]))
    edges = {a: set() for a in exprs}
    for a, (body, _) in exprs.items():
        for b in exprs:
            if b != a and b and re.search(r"(?<![\w.])" + re.escape(b) + r"(?![\w.])", body):
                edges[a].add(b)
    out = {}
    for a in exprs:
        seen, frontier, depth = {}, {a}, 0
        while frontier:
            depth += 1
            nxt = set()
            for x in frontier:
                for y in edges.get(x, ()):
                    if y != a and y not in seen:
                        seen[y] = depth
                        nxt.add(y)
            frontier = nxt
        for b, d in seen.items():
            out[(a, b)] = (d, exprs[b][1])
    return out


def test_parameter_updates_apply_once(spark, folder):
    rows = jobs.run_update_environment_parameters(spark, folder).collect()
    for r in rows:
        assert _param(r.new_text, "database") == r.database
    drift = jobs.run_env_param_drift(spark, folder).collect()
    updated = {(r.workspace, r.path) for r in rows}
    assert updated <= {(r.workspace, r.path) for r in drift}
    # Drift the update cannot fix: the parameter line is missing (or hidden
    # behind a byte-order mark), so the current value reads as null.
    for r in drift:
        if (r.workspace, r.path) not in updated:
            assert r.url is None or r.database is None
