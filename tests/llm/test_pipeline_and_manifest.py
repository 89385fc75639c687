"""Rows kept by the corpus stages, language profiles, conversation repair and the manifest. All inputs are made up."""

import hashlib
import heapq
import random
import re

import pytest
from pyspark.sql import functions as F

from clickweave.llm import decontamination, languages, manifest, repairs, simhash
from clickweave.session import materialize


def documents(spark, rows):
    return materialize(spark.createDataFrame(rows, "doc_id bigint, text string, note string"), "test-documents")


def test_stages_drop_rows_and_not_ids(spark):
    leak = "one two three four five six seven eight nine ten"
    docs = documents(spark, [(1, "a first text about rivers", "a"), (1, "another text about stones", "b"), (None, leak, "c"),
                             (None, "a clean text without a number", "d"), (2, "a first text about rivers", "e"), (3, None, "f")])
    assert {r.note for r in simhash.keep_one_per_group(docs).collect()} == set("abcdf")
    items = spark.createDataFrame([(7, leak)], "item_id bigint, text string")
    clean = decontamination.drop_contaminated(docs, items)
    assert clean.columns == docs.columns and {r.note for r in clean.collect()} == set("abdef")
    assert simhash.keep_one_per_group(spark.createDataFrame([(1, "x"), (2, "x")], "doc_id int, text string")).count() == 1


def test_texts_are_shuffled_alike_at_every_size(spark):
    docs = documents(spark, [(i, f"text number {i} of a few", "") for i in range(5)])
    plan = simhash.keep_one_per_group(docs)._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan


def test_languages_are_told_apart(spark):
    rng = random.Random(1)
    letters = {"aa": "abcdefgh", "bb": "ghijklmn", "cc": "абвгдежз"}
    say = lambda lang, n: " ".join("".join(rng.choice(letters[lang]) for _ in range(rng.randrange(2, 7))) for _ in range(n))
    known = [(say(lang, 30), lang) for lang in letters for _ in range(20)] + [("???", "aa"), (None, "bb"), ("abc", None)]
    model = languages.learn_languages(spark.createDataFrame(known, "text string, lang string"))
    assert model[0] == ["aa", "bb", "cc"]
    texts = [(say(lang, 8), lang) for lang in letters for _ in range(30)] + [(None, "und"), ("", "und"), ("12 !?", "und"), (say("bb", 9000), "bb")]
    docs = spark.createDataFrame([(t, lang, 1.5) for t, lang in texts], "text string, truth string, score double")
    got = languages.tell_languages(docs, model).collect()
    assert sum(r.lang_pred == r.truth for r in got) >= len(texts) - 2
    assert all(0 <= r.score <= 1 for r in got) and [r.lang_pred for r in got[-4:]] == ["und", "und", "und", "bb"]
    nothing = languages.learn_languages(docs.select("text", F.lit(None).cast("string").alias("lang")))
    assert {(r.lang_pred, r.score) for r in languages.tell_languages(docs, nothing).collect()} == {("und", 0.0)}


def cheapest_repair(rows):
    """Cheapest edits by a search over (cost, initials) pairs."""
    seen, faults = set(), []
    for role, text in rows:
        again = (role, text) in seen
        seen.add((role, text))
        faults.append("gone" if again or not text.strip(" \t\n\v\f\r") else "cut" if not re.search(r"[.!?]\s*$", text) else "")
    fits = lambda roles: re.match(r"(s?(ua)*u?)?$", roles)
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, i, roles, out = heapq.heappop(heap)
        if (i, roles[-1:]) in done:
            continue
        done.add((i, roles[-1:]))
        if i == len(rows) and re.match(r"(s?(ua)+)?$", roles):
            return cost, audit, list(out)
        ways = [(5, "I", i, x, name, "") for x, name in repairs.ROLES.items()]
        if i < len(rows):
            role, text = rows[i]
            heapq.heappush(heap, (cost + 2, audit + "D", i + 1, roles, out))
            if faults[i] != "gone":
                extra = 5 if faults[i] else 0
                ways += [(extra, "K", i + 1, role[:1], role, text)] if role else []
                ways += [(1 + extra, "R", i + 1, x, name, text) for x, name in repairs.ROLES.items()]
        for more, letter, at, x, name, text in ways:
            if fits(roles + x):
                heapq.heappush(heap, (cost + more, audit + letter, at, roles + x, out + ((name, text),)))


def test_repairs_match_a_search(spark):
    rng = random.Random(2)
    chats = [[(rng.choice(["user", "assistant", "system", "tool", ""]), rng.choice(["a.", "b", "", "c!", "d?  ", "e."]))
              for _ in range(rng.randrange(1, 9))] for _ in range(300)]
    rows = [(c, i, role, text, "x") for c, chat in enumerate(chats) for i, (role, text) in enumerate(chat)]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, audit string")
    got = {r.conv_id: r for r in repairs.repair_conversations(turns).collect()}
    digests = {r.conv_id: r for r in repairs.repair_digests(turns).collect()}
    for c, chat in enumerate(chats):
        cost, audit, out = cheapest_repair(chat)
        assert (got[c].cost, got[c].audit, [tuple(t) for t in got[c].turns]) == (cost, audit, out)
        said = "\n".join(f"{role}:{text}" for role, text in out)
        assert digests[c].repaired_sha256 == hashlib.sha256(said.encode()).hexdigest() and digests[c].audit == audit


def test_repair_of_odd_conversations(spark):
    long = [(2, i, "assistant" if i % 2 else "user", f"turn {i}.") for i in range(400)]
    turns = spark.createDataFrame([(None, None, None, None), (1, 5, "user", "hi."), (1, 9, "assistant", "ho."), *long],
                                  "conv_id int, turn int, role string, text string")
    got = {r.conv_id: r for r in repairs.repair_conversations(turns).collect()}
    assert (got[None].blank, got[None].audit, got[None].gaps, got[None].turns) == (1, "D", 0, [])
    assert (got[1].gaps, got[1].cost, got[2].audit) == (3, 0, "K" * 400)
    assert repairs.repair_digests(turns.where("false")).collect() == []


def prove(rows):
    """``leaf, subroot, root, proof`` and where another leaf would arrive, worked out in plain Python."""
    sha = lambda s: hashlib.sha256(s).hexdigest()
    part = lambda v: b"-" if v is None else b"%d:" % len(str(v).encode()) + str(v).encode()
    leaf = lambda row, text: sha(b"".join(map(part, (*row[:4], text))))

    def tree(level):
        levels = [level]
        while len(level) > 1:
            level = [sha("".join(level[i:i + 16]).encode()) for i in range(0, len(level), 16)]
            levels.append(level)
        return levels

    def siblings(levels, i):
        for level in levels[:-1]:
            run = level[i // 16 * 16:i // 16 * 16 + 16]
            yield run[:i % 16], run[i % 16 + 1:]
            i //= 16
    sources = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[4]))):
        sources.setdefault(row[1], []).append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree([leaf(r, r[4]) for r in sources[s]]) for s in names]
    top = tree([t[-1][0] for t in trees])
    for k, name in enumerate(names):
        for i, row in enumerate(sources[name]):
            way = [*siblings(trees[k], i), *siblings(top, k)]
            end = leaf(row, row[5])
            for before, after in way:
                end = sha(("".join(before) + end + "".join(after)).encode())
            yield (row[0], trees[k][0][i], trees[k][-1][0], top[-1][0], sha("".join("".join(a + b) for a, b in way).encode()),
                   end, end == top[-1][0])


@pytest.mark.parametrize("sizes", [[1], [17], [1, 1], [300, 16, 1, 2], [3] * 40])
def test_manifest_matches_plain_hashing(spark, monkeypatch, sizes):
    monkeypatch.setattr(manifest, "SLICE", 64)
    rows = [(i, None if s == 1 else f"s{s}é", None if i % 7 == 0 else "en", i, None if i % 11 == 5 else f"Text {i}",
             None if i % 11 == 5 else f"text {i}" if i % 3 == 0 else f"Text {i}") for s, n in enumerate(sizes) for i in range(s * 1000, s * 1000 + n)]
    rows += rows[:2] if len(sizes) > 2 else []  # repeated rows
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, lang string, n_chars bigint, text string, received string")
    got = manifest.check_documents(docs.withColumn("place", F.lit(0)), "received").collect()
    assert sorted(map(tuple, got), key=str) == sorted(prove(rows), key=str)


def test_manifest_of_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id bigint, source string, lang string, n_chars bigint, text string")
    assert manifest.check_documents(docs).collect() == []
