"""Hard negatives, secrets and proofs against plain-Python readings; all vectors, keys and texts are made up."""

from __future__ import annotations

import base64
import json
import math
import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from eventflow.llm import hard_negatives as mining
from eventflow.llm import merkle_manifest as merkle
from eventflow.llm import queries
from eventflow.llm.secret_scan import find_secrets

# --- hard negatives


def vectors(seed: int, n: int, width: int = 12):
    r = random.Random(seed)
    centres = [[r.gauss(0, 0.2) for _ in range(width)] for _ in range(4)]
    rows = [(i, [x + r.gauss(0, 0.08) for x in centres[i % 4]], r.randrange(3) if r.random() < 0.4 else i % 4) for i in range(n)]
    rows[1] = (1, None, 2)
    rows[2] = (2, [None] * width, 2)
    rows[3] = (3, [math.nan] * width, 1)
    rows[4] = (4, [math.inf] * width, 1)
    rows[5] = (5, rows[9][1], None)
    rows[6] = (6, rows[10][1], rows[10][2])  # equal vectors: a tie
    rows[7] = (7, [], 1)
    rows[8] = (None, rows[10][1], 1)
    rows[12] = (12, [1e30] * width, 0)
    rows[13] = (13, [0.5], 0)  # shorter than the others
    return rows


def mined_by_hand(rows, step):
    whole = {
        i: ([math.floor(256 * x) for x in v], label) for i, v, label in rows
        if None not in (i, v, label) and all(x is not None and math.isfinite(x) and abs(x) < 1e6 for x in v)
    }
    score = lambda a, b: sum(x * y for x, y in zip(whole[a][0], whole[b][0]))
    out = set()
    for a in (i for i in whole if i % step == 0):
        ranked = sorted((-score(a, b), b) for b in whole if b != a)
        for p, positive in [(-s, b) for s, b in ranked if whole[b][1] == whole[a][1]][:5]:
            fits = [(b, -s) for s, b in ranked if whole[b][1] != whole[a][1] and 80 * p <= -100 * s <= 100 * p]
            out |= {(a, positive, rank, b, p, s) for rank, (b, s) in enumerate(fits[:5], 1)}
    return out


@pytest.mark.parametrize("anchors", [10_000, 9])
def test_negatives_match_brute_force(spark, monkeypatch, anchors):
    monkeypatch.setattr(mining, "ANCHORS", anchors)
    rows = vectors(5, 400)
    items = spark.createDataFrame([(*r, 1.0) for r in rows], "vec_id long, embedding array<double>, label int, score double").repartition(5)
    found = [tuple(r) for r in mining.mine_negatives(items, "id % 10 = 0").collect()]
    want = mined_by_hand(rows, 10)
    assert len(want) > 100 and len(found) == len(want) and set(found) == want


def test_negatives_of_an_empty_table(spark):
    items = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert queries.hard_negatives(items).collect() == []


# --- secrets


def der(tag: int, *parts: bytes) -> bytes:
    body = b"".join(parts)
    size = len(body)
    return bytes([tag]) + (bytes([size]) if size < 128 else b"\x82" + size.to_bytes(2) if size > 255 else b"\x81" + bytes([size])) + body


def number(x: int, size: int) -> bytes:
    return der(2, (x % 127 + 1).to_bytes(1) * size)


RSA = der(0x30, der(2, b"\0"), *[number(i, n) for i, n in enumerate([129, 3, 128, 65, 65, 64, 64, 64])])
WRAPPED = der(0x30, der(2, b"\0"), der(0x30, der(6, b"+ep")), der(4, der(4, b"k" * 32)))
PUBLIC = der(0x30, der(0x30, der(6, b"+ep")), der(3, b"\0" + b"k" * 40))
PART = lambda data: len(data).to_bytes(4) + data
SSH = b"openssh-key-v1\0" + PART(b"none") + PART(b"none") + PART(b"") + (1).to_bytes(4) + PART(b"p" * 51) + PART(b"s" * 136)


def b64(data: bytes) -> str:
    return base64.b64encode(data).decode()


def lines(text: str, end: str = "\n") -> str:
    return end.join(text[i:i + 64] for i in range(0, len(text), 64))


def token(header: object) -> str:
    url = lambda data: base64.urlsafe_b64encode(data).decode().rstrip("=")
    return ".".join([url(json.dumps(header).encode()), url(b'{"sub": 1}'), url(b"signature bytes")])


SIGNED = token({"alg": "HS256", "typ": "JWT"})
CASES = [
    (None, []), ("", []), ("no secrets, only words " * 50, []),
    ("é PassWord: 'abcdefgh' token=short secret = \"0123/45_\"", [("assign", 2, 21), ("assign", 35, 53)]),
    ("password=token:abcdefghij", []),  # the first name takes the second one as its value
    ("apiKey=AKIAABCDEFGHIJKL.", [("assign", 0, 24), ("access", 7, 23)]), ("AKIAABCDEFGHIJK", []),
    ("x" + "0a" * 16, [("hex", 1, 33)]), ("0a" * 15, []),
    (f"> {b64(RSA)} <", [("key", 2, 2 + len(b64(RSA).rstrip("=")))]),
    (f"x\n{lines(b64(RSA))}\nwords", [("key", 2, 2 + len(lines(b64(RSA).rstrip('='))))]),
    (f"{lines(b64(WRAPPED), chr(92) + 'n')}", [("key", 0, len(lines(b64(WRAPPED).rstrip('='), "\\n")))]),
    (f"{lines(b64(SSH))}", [("key", 0, len(lines(b64(SSH).rstrip('='))))]),
    (WRAPPED.hex().upper(), [("key", 0, 2 * len(WRAPPED))]),
    (b64(PUBLIC), []), (b64(RSA[:-40]), []), (b64(RSA[:20] + b"\7" + RSA[20:]), []),
    (f"({SIGNED})", [("token", 1, 1 + len(SIGNED))]), (token({"alg": "none"}), []), (token(["alg"]), []), (token({"typ": "x"}), []),
]


def test_secrets_are_confirmed(spark):
    docs = spark.createDataFrame([(t, i, "x") for i, (t, _) in enumerate(CASES)] * 2, "text string, n int, secrets string").repartition(3)
    found = find_secrets(docs).collect()
    assert len(found) == 2 * len(CASES)
    for row in found:
        assert [tuple(s) for s in row["secrets"]] == CASES[row["n"]][1], CASES[row["n"]]
    assert find_secrets(docs.limit(0)).collect() == []


def test_secret_digests(spark, tmp_path):
    texts = [t for t, _ in CASES] + ["a " * 200_000 + "token=abcdefgh"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spans = [s for _, s in CASES] + [[("assign", 400_000, 400_014)]]
    told = lambda found: ",".join(":".join(map(str, s)) for s in found)
    for row in queries.document_secrets(spark, str(tmp_path)).collect():
        want = spans[row["doc_id"]]
        base = [s for s in want if s[0] in ("assign", "access", "hex")]
        counts = tuple(sum(s[0] == kind for s in want) for kind in ("assign", "access", "hex"))
        assert tuple(row)[1:] == (*counts, sha256(told(base).encode()).hexdigest(), told(want))


# --- proofs


def h(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[str]]:
    """Root and each leaf's siblings, level by level."""
    siblings, under = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 3)
        for start in runs:
            for i in range(start, min(start + 3, len(nodes))):
                for leaf in under[i]:
                    siblings[leaf] += "".join(nodes[start:i] + nodes[i + 1:start + 3])
        under = [sum(under[s:s + 3], []) for s in runs]
        nodes = [h("".join(nodes[s:s + 3])) for s in runs]
    return nodes[0], siblings


@pytest.mark.parametrize("height", [1, 2, 6])
def test_proofs_match_a_plain_tree(spark, height):
    field = lambda x: "-" if x is None else f"{len(str(x).encode())}:{x}"
    sizes = {None: 3, "": 1, "b": 82, "a": 10, "é": 27, "z": 4}
    docs, i = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            i += 1
            text = None if i % 11 == 0 else f"é line {i}" + "\n" * (i % 3)
            docs.append((i * 37 % 1009, source, "en" if i % 5 else None, i, text, text if i % 2 else text and text.replace("\n", "")))
    docs += [(None, "a", None, None, None, None), docs[-1]]  # no id, and a repeated row
    frame = spark.createDataFrame(docs, "doc_id long, source string, lang string, n_chars int, text string, received string").repartition(4)
    rows = queries.manifest_proofs(frame, height).collect()
    assert len(rows) == len(docs)
    order = lambda x: (x is not None, x if x is not None else 0)
    groups = [sorted((d for d in docs if d[1] == s), key=lambda d: order(d[0])) for s in sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))]
    leaves = [[h("".join(map(field, d[:5]))) for d in g] for g in groups]
    subtrees = [tree(g) for g in leaves]
    root, above = tree([r for r, _ in subtrees])
    want = sorted(
        (str(d[0]), leaf, subroot, root, h(under + above[g]), (d[4] or "").count("\n") == (d[5] or "").count("\n"))
        for g, (subroot, witnesses) in enumerate(subtrees) for d, leaf, under in zip(groups[g], leaves[g], witnesses)
    )
    assert sorted((str(r["doc_id"]), *tuple(r)[1:5], r["verified"]) for r in rows) == want
    assert all((r["folded_root"] == root) == r["verified"] for r in rows)


def test_proofs_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, leaf string, proof string")
    assert merkle.prove_rows(docs, "leaf", "source", "doc_id").collect() == []
