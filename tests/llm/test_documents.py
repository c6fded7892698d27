"""Operators on document texts against plain-Python readings of their rules; all texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from eventflow.llm import decontaminate, license_scan, ngram_join, quality_rules, source_mix, token_counts, toxicity
from eventflow.llm.hilbert_shards import assign_shards, hilbert_index
from eventflow.llm.source_mix import mix_sources, share_targets

SCHEMA = "doc_id long, text string, source string, lang string, n_chars int, size int, toxicity string"
ODD = [None, "", " \n\t", "one", "two words", "two words", "É\u00a0x \u2028 y", "a " * 3000]


def documents(spark, texts):
    """Rows with a null id and columns that are named like results."""
    rows = [(None if i == 1 else i, t, ("b", None, "a", "b")[i % 4], "en", len(t or ""), i, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def prose(seed, n=120):
    r = random.Random(seed)
    return [f"w{r.randrange(5000)}" for _ in range(n)]


def near_copies():
    texts = []
    for group in range(4):
        base = prose(group)
        for copy in range(12):
            changed = list(base)
            for k in range(copy % 5):
                changed[(copy * 17 + k * 29) % 120] = f"new{copy}"
            texts.append(" ".join(changed))
    return texts


@pytest.mark.parametrize("small", [2, 8])
def test_links_match_brute_force(spark, monkeypatch, small):
    monkeypatch.setattr(ngram_join, "SMALL", small)
    shared = " ".join(prose(99, 40))
    texts = ODD + near_copies() + [" ".join(prose(i, 30)) + " " + shared for i in range(100, 130)] + ["One TWO three", "one two three"]
    sets = [ngram_join.shingles(ngram_join.words_of(t.encode() if t else None)) for t in texts]
    ids = [None if i == 1 else i for i in range(len(texts))]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    want = {(ids[i], len(sets[i]), min((ids[j] for j in range(len(ids)) if group[j] == group[i] and ids[j] is not None), default=None)) for i in range(len(ids))}
    assert {tuple(r) for r in ngram_join.link_documents(documents(spark, texts)).collect()} == want


def test_similar_sets_meet_in_few_signatures():
    r = random.Random(5)
    for size in (1, 2, 7, 40, 400):
        a = [r.randrange(1 << 64) for _ in range(size)]
        b = a[:-(-size * 86 // 100)] + [r.randrange(1 << 64) for _ in range(size * 14 // 100)]
        frequent = np.array(sorted(a[::9]), dtype=np.uint64)
        found = [ngram_join.signatures(np.array(sorted(x), dtype=np.uint64), 75, frequent) for x in (a, b)]
        assert 100 * len(set(a) & set(b)) >= 75 * len(set(a) | set(b))
        assert len(set(found[0]) & set(found[1])) >= min(ngram_join.SHARED, -(-75 * size // 100))
        assert len(found[0]) <= size * 25 // 100 + ngram_join.SHARED


def test_a_common_passage_joins_no_unrelated_crowds(spark, monkeypatch):
    crowds, compare = [], ngram_join._compare_blocks

    def watched(crowded, *rest):
        crowds.extend(r[0] for r in crowded.groupBy("crowd").count().select("count").collect())
        return compare(crowded, *rest)

    monkeypatch.setattr(ngram_join, "_compare_blocks", watched)
    monkeypatch.setattr(ngram_join, "FREQUENT", 1000)  # as if the sampled documents did not show the passage
    passage, texts = " ".join(prose(101, 20)), []
    for group in range(3):
        base = prose(group, 300)
        for version in range(12):  # versions of a text, too different to be linked
            texts.append(" ".join([f"new{version}" if i % 25 == version else w for i, w in enumerate(base)]) + " " + passage)
    found = ngram_join.link_documents(documents(spark, texts)).collect()
    assert crowds and max(crowds) <= 12
    assert len({r["component_id"] for r in found}) == len(texts)


def test_sets_with_enough_shingles_of_their_own_are_not_compared(spark, monkeypatch):
    compared, compare = [], ngram_join._compare_blocks

    def watched(crowded, *rest):
        compared.extend(r[0] for r in crowded.select("node").collect())
        return compare(crowded, *rest)

    monkeypatch.setattr(ngram_join, "_compare_blocks", watched)
    monkeypatch.setattr(ngram_join, "FREQUENT", 1000)  # as if the sampled documents did not show the passage
    passage = " ".join(prose(101, 300))
    texts = [" ".join(prose(i, 150)) + " " + passage for i in range(20)]
    found = ngram_join.link_documents(documents(spark, texts)).collect()
    assert not compared
    assert len({r["component_id"] for r in found}) == len(texts)


def test_links_of_an_empty_table(spark):
    assert ngram_join.link_documents(documents(spark, ["x"]).limit(0)).collect() == []


def test_quality_measures_and_verdicts(spark):
    def expected(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        covered = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))

    clean = [" ".join(prose(i)) for i in range(40)]
    spam = [" ".join(w + "***" for w in prose(i)) for i in range(50, 58)]
    texts = ODD + clean + spam + ["same line\nsame line\n same line", " ".join(prose(1, 20) * 2)]
    rows = quality_rules.judge_quality(documents(spark, texts)).collect()
    assert sorted(tuple(r["quality_measures"])[:5] for r in rows) == sorted(map(expected, texts))
    verdict = {r["text"]: r["accepted"] for r in rows}
    assert all(verdict[t] for t in clean) and not any(verdict[t] for t in spam)
    assert quality_rules.judge_quality(documents(spark, ["x"]).limit(0)).collect() == []


def test_toxicity_learns_words_of_labelled_texts(spark):
    texts = ODD + [" ".join(prose(i, 40) + (["scoundrel"] if i % 4 == 0 else [])) for i in range(8, 408)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(8, 308)] + [(None, 1), (9, None)], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["toxicity"] for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()}
    assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(308, 408))
    assert toxicity.fit_toxicity(docs, labels.limit(0)) == {}


def test_token_counts_equal_greedy_longest_match(spark):
    pieces = [b" ", b"a", b"b", b"ab", b" ab", b"abcab", b"c", b"bcab", b"caba"]

    def greedy(word):
        count = 0
        while word:
            fit = max((p for p in pieces if word.startswith(p)), key=len, default=None)
            if fit is None:
                return None
            word, count = word[len(fit):], count + 1
        return count

    automaton, r = token_counts.PieceAutomaton(pieces), random.Random(1)
    for _ in range(2000):
        word = "".join(r.choice("abc") for _ in range(r.randrange(1, 14))).encode()
        assert automaton.count(word) == greedy(word)
    assert automaton.count(b"abz") == 1
    got = {r["text"]: r["n_tokens"] for r in token_counts.count_tokens(documents(spark, [None, "", "ab abc"]), pieces).collect()}
    assert got == {None: 0, "": 0, "ab abc": 3}


def test_benchmark_passages_are_found_with_few_edits(spark):
    passages = [" ".join(prose(i, 30)) for i in range(3)]
    edited = passages[1][:50] + "xy" + passages[1][53:]
    texts = ODD + [" ".join(prose(9)) + " " + passages[0].upper() + " end", "start " + edited, passages[2][:60], " ".join(prose(7))]
    benchmark = spark.createDataFrame([(i, p) for i, p in enumerate(passages)] + [(8, None), (None, "short")], "item_id long, text string")
    rows = decontaminate.find_passages(documents(spark, texts), benchmark).collect()
    hits = {r["doc_id"]: [tuple(h) for h in r["benchmark_hits"]] for r in rows if r["benchmark_hits"]}
    start = len(" ".join(prose(9))) + 1
    assert hits == {8: [(0, start, start + len(passages[0]), 0)], 9: [(1, 6, 6 + len(edited), 3)]}


def least_edits(passage, text):
    """Least edit distance of the passage to any part of the text."""
    row = [0] * (len(text) + 1)
    for i, letter in enumerate(passage, 1):
        before, row[0] = row[0], i
        for j, other in enumerate(text, 1):
            before, row[j] = row[j], min(before + (letter != other), row[j] + 1, row[j - 1] + 1)
    return min(row)


@pytest.mark.parametrize("block", [4_000_000, 300])
def test_benchmark_hits_equal_a_full_alignment(spark, monkeypatch, block):
    monkeypatch.setattr(decontaminate, "BLOCK", block)
    passages, r = [" ".join(prose(i, 15)) for i in range(8)], random.Random(3)
    texts = []
    for i in range(24):
        words = passages[i % 8].split()
        for k in r.sample(range(15), i // 6):
            words[k] = r.choice(["", "x", "other", words[k][::-1]])
        texts.append(" ".join(prose(50 + i, 9) + words + prose(80 + i, 9)))
    texts += [cut for p in passages for cut in (p[:-8], p[8:], "x " + p[:-8], p[:-9], p[9:])]
    benchmark = spark.createDataFrame(enumerate(passages), "item_id long, text string")
    rows = decontaminate.find_passages(documents(spark, texts), benchmark).collect()
    want = {(t, i) for t in texts for i, p in enumerate(passages) if least_edits(p, t) <= len(p) // 10}
    assert {(r["text"], h["item"]) for r in rows for h in r["benchmark_hits"]} == want and 36 <= len(want) < 64


def test_short_benchmark_passages_stand_alone(spark):
    texts = [None, "", "Ab, cab ab", "abc", "12345678 ab 1234567", "x" * 50]
    benchmark = spark.createDataFrame([(1, "ab"), (2, "AB"), (3, "1234567"), (4, " \n"), (5, "")], "item_id long, text string")
    rows = decontaminate.find_passages(documents(spark, texts), benchmark).collect()
    hits = {r["text"]: sorted((h["item"], h["start"], h["end"]) for h in r["benchmark_hits"]) for r in rows if r["benchmark_hits"]}
    assert hits == {"Ab, cab ab": [(1, 0, 2), (1, 8, 10), (2, 0, 2), (2, 8, 10)], "12345678 ab 1234567": [(1, 9, 11), (2, 9, 11), (3, 12, 19)]}


def test_license_phrases_and_notices(spark):
    texts = ODD + ["Under the MIT-License.\nmit license", "x\nLicensed under the APACHE License, version 2.0 now", "the apache project"]
    docs = documents(spark, texts)
    hits = {r["doc_id"]: (r["n_words"], [tuple(h) for h in r["phrase_hits"]]) for r in license_scan.phrase_matches(docs).collect()}
    assert hits[8] == (6, [(2, "mit"), (4, "mit")]) and hits[9][1] == [(4, "apache")] and hits[10][1] == [] and hits[0] == (0, [])
    found = {(r["doc_id"], r["line"], r["label"], r["containment"]) for r in license_scan.template_matches(docs).collect()}
    assert found == {(8, 0, "mit", 0.8), (9, 1, "apache-2.0", 1.0)}  # four of the five words of the first notice


def matches_by_hand(text, templates, percent=80):
    """Labels of all windows that hold enough of a template, one of its names, and no longer name in its place."""
    found = re.findall(license_scan.WORD, (text or "").lower())
    names = [name.split() for _, _, *listed in templates for name in listed]
    out = set()
    for label, notice, *own in templates:
        notice = re.findall(license_scan.WORD, notice.lower())
        span, need = 2 * len(notice), -(-percent * len(set(notice)) // 100)
        version = [w for w in notice if w.isdigit()][:1]
        for start in range(-span, len(found)):
            window = range(max(start, 0), min(start + span, len(found)))
            if not own:
                if len({found[i] for i in window} & set(notice)) >= need:
                    out.add(label)
                continue
            for name in (n.split() for n in own):
                lead = set(notice[:notice.index(name[0])]) if name[0] in notice else set()
                for i in window:
                    if found[i:i + len(name)] != name or i + len(name) > start + span:
                        continue
                    if any(
                        len(other) > len(name) and other[k:k + len(name)] == name and i >= k and found[i - k:i - k + len(other)] == other
                        for other in names for k in range(len(other))
                    ):
                        continue
                    before, whole = {found[j] for j in window if j < i}, {found[j] for j in window}
                    if set(version) <= whole and len(before & lead) + len(whole & (set(notice) - lead)) >= need:
                        out.add(label)
    return out


def test_license_notices_match_a_scan_of_all_windows(spark):
    r = random.Random(8)
    texts = ["", None]
    for n in range(150):
        parts = []
        for _ in range(r.randrange(1, 4)):
            _, notice, *_ = r.choice(license_scan.TEMPLATES)
            found = notice.split()
            for _ in range(r.randrange(5)):  # words are left out, added, or moved
                i = r.randrange(len(found))
                found[i:i + 1] = r.choice([[], [found[i], "word"], [r.choice(found)], ["MIT"], ["Apache"]])
                found = found or ["x"]
            parts += [*found, *["filler"] * r.randrange(12)]
        texts.append(" ".join(parts))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {}
    for row in license_scan.template_matches(docs).collect():
        got.setdefault(row["doc_id"], set()).add(row["label"])
    want = {i: labels for i, t in enumerate(texts) if (labels := matches_by_hand(t, license_scan.TEMPLATES))}
    assert got == want and len(want) > 60


def test_license_notices_may_be_wrapped(spark):
    texts = [
        "x\n# Redistribution and use in source and binary forms, with or without\n#\n# modification, are permitted",
        None,
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0",
        "\n".join("This Source Code Form is subject to the terms of the Mozilla Public License v 2 0".split()),
        "redistribution and use in source and binary " + "word " * 40 + "forms with or without modification are permitted",
    ]
    found = {(r["doc_id"], r["line"], r["label"], r["containment"]) for r in license_scan.template_matches(documents(spark, texts)).collect()}
    assert found == {(0, 1, "bsd", 1.0), (2, 0, "mpl-2.0", 1.0), (3, 0, "mpl-2.0", 1.0)}


def test_license_notices_are_told_apart(spark):
    creative = "This work is licensed under a Creative Commons Attribution{} International License"
    gnu = "This work is licensed under{} the GNU {}General Public License{}"
    texts = {
        "Released under the Apache License.": [],
        "released under the BSD license": [],
        "Copyright MIT. Released under the BSD license": [],
        "released " + "word " * 40 + "under mit the " + "word " * 40 + "license": [],
        "Released under the MIT open source licence": ["mit"],
        "Released under the MIT License and the Apache License, Version 2.0": ["apache-2.0", "mit"],
        creative.format(" 4.0"): ["cc-by-4.0"],
        creative.format(" 3.0"): [],
        creative.format("-ShareAlike 4.0"): ["cc-by-sa-4.0"],
        creative.format("-Share Alike 4.0"): ["cc-by-sa-4.0"],
        creative.format("-NonCommercial 4.0"): ["cc-by-nc-4.0"],
        creative.format("-NonCommercial-ShareAlike 4.0"): ["cc-by-nc-sa-4.0"],
        creative.format(" 4.0") + ". " + creative.format("-ShareAlike 4.0"): ["cc-by-4.0", "cc-by-sa-4.0"],
        gnu.format("", "", ", version 3"): ["gpl-3.0"],
        gnu.format(" version 3 of", "", ""): ["gpl-3.0"],
        gnu.format("", "", ", version 2"): [],
        gnu.format("", "Lesser ", ", version 3"): ["lgpl-3.0"],
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r["doc_id"], r["label"]) for r in license_scan.template_matches(docs).collect()}
    assert {text: sorted(label for j, label in found if j == i) for i, text in enumerate(texts)} == texts


def test_rounding_keeps_each_rows_expected_value():
    rng = np.random.default_rng(3)
    sizes, chances = [900, 40, 30, 30, 7], [0.75, 0.75, 0.3, 0.75, 0.5]
    taken, runs = np.zeros(5), 4000
    for _ in range(runs):
        rows = pd.DataFrame({"unit": range(5), "size": sizes, "chance": chances, "luck": rng.random(5)})
        done = source_mix.round_in_pairs(rows).sort_values("unit")["chance"].to_numpy()
        assert ((done > 0) & (done < 1)).sum() <= 1 and abs(done @ sizes - np.dot(chances, sizes)) < 1e-6
        taken += np.where((done > 0) & (done < 1), rng.random(5) < done, done)
    assert np.abs(taken / runs - chances).max() < 0.03


def test_small_sources_come_near_their_targets(spark):
    r = random.Random(4)
    texts = [(i, "abcdef"[i % 6], "w " * int(r.lognormvariate(5, 1.2))) for i in range(300)]
    rows = mix_sources(spark.createDataFrame(texts, "doc_id long, source string, text string"), {s: i % 3 + 1 for i, s in enumerate("abcdef")})
    for s in rows.groupBy("source").agg(F.sum(F.col("mix_size") * F.col("mix_copies")).alias("taken"), F.first("mix_target").alias("target")).collect():
        assert abs(s["taken"] - s["target"]) <= 0.02 * s["target"], s


def test_mix_meets_its_targets_and_repeats(spark):
    texts = ODD + [" ".join(prose(i, 5 + i % 50)) for i in range(600)]
    docs = documents(spark, texts)
    rows = mix_sources(docs, {"a": 1, "b": 2, None: 3}).collect()
    assert len(rows) == len(texts) and all(0 <= r["mix_copies"] <= 3 for r in rows)
    for source in ("a", "b", None):
        own = [r for r in rows if r["source"] == source]
        assert sum(r["mix_size"] for r in own) == own[0]["mix_source_size"]
        assert abs(sum(r["mix_size"] * r["mix_copies"] for r in own) - own[0]["mix_target"]) <= max(r["mix_size"] for r in own)
    assert sorted(map(str, rows)) == sorted(map(str, mix_sources(docs.repartition(7), {"a": 1, "b": 2, None: 3}).collect()))
    assert share_targets({"a": 10, "b": 90}, {"a": 1, "b": 1}, 100, 3) == {"a": 30.0, "b": 70.0}
    assert mix_sources(docs.limit(0), {}).collect() == []


def test_hilbert_neighbours_touch_and_shards_are_gapless(spark):
    grid = spark.range(512).selectExpr("int(id % 8) x", "int(id div 8 % 8) y", "int(id div 64) z")
    path = [tuple(r)[:3] for r in grid.withColumn("h", hilbert_index([grid.x, grid.y, grid.z], 3)).orderBy("h").collect()]
    assert len(set(path)) == 512 and all(sum(abs(a - b) for a, b in zip(p, q)) == 1 for p, q in zip(path, path[1:]))
    docs = documents(spark, ODD + ["same"] * 30)
    rows = assign_shards(docs.union(docs), ["lang", "source", "n_chars"], 8, ["doc_id"]).collect()
    slots = [sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(8)]
    assert all(s == list(range(len(s))) for s in slots) and {len(s) for s in slots} <= {len(rows) // 8, len(rows) // 8 + 1}
    assert assign_shards(docs.limit(0), ["lang"], 8, ["doc_id"]).collect() == []
