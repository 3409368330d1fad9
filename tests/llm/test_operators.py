"""The training-data operators on small made-up tables, against plain Python."""

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from stationstats.llm import (chat, decontaminate, exact, language, packing, passages, quality, sharding, simhash,
                              templates, token_files, tokens)

# Made-up words; every text below is invented for these tests.
WORDS = ["lore", "mipsu", "dolo", "sita", "Amet", "conse", "tetur", "adi", "pisci", "élit"]
CLASHING = ["n", "n_hit", "digest", "keep_id", "part", "fingerprint", "seed", "label", "score", "packer", "root",
            "_id", "_n", "_print", "_text_digest", "text_digest", "Text_Print", "several_id", "goes", "kept", "_part", "_at", "_start"]


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


LONG = prose(1, 9000)
ROWS = [(1, prose(2, 80)), (2, prose(2, 80).upper().replace("É", "é")), (3, prose(2, 80) + " end"), (4, None), (5, ""), (6, " \n"),
        (7, LONG), (8, LONG), (9, "漢字 " + prose(3, 70)), (10, prose(4, 60) + "\n" + prose(2, 80)), (11, "x"), (11, "x"), (None, "y")]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows and further columns whose names the operators use themselves."""
    df = spark.createDataFrame(ROWS, "doc_id long, text string").repartition(3)
    return df.withColumns({c: F.lit("other") for c in CLASHING})


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def test_equal_texts_keep_their_last_row(docs, none):
    groups = defaultdict(list)
    for key, text in ROWS:
        groups[lower(text)].append(key)
    found = exact.find_duplicates(docs)
    for r in found.collect():
        same = next(v for t, v in groups.items() if hashlib.sha256(t.encode()).hexdigest() == r.text_sha256)
        keep = max((k for k in same if k is not None), default=None)
        assert (r.keep_id, r.group_size, r.kept) == (keep, len(same), r.doc_id == keep)
    kept = exact.keep_rows(docs, found)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == sorted(max(k or 0 for k in v) for v in groups.values())
    assert exact.find_duplicates(none).count() == 0


def test_digest_index_remembers_earlier_texts(spark, tmp_path):
    frame = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    tables = len(spark.catalog.listTables())
    marks = lambda found: {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found.collect()}
    with exact.DigestIndex(spark, str(tmp_path / "index"), 2) as first:
        assert marks(first.add(frame([(1, "a"), (2, "b"), (3, "A")]))) == {1: (3, 2, False), 2: (2, 1, True), 3: (3, 2, True)}
    with exact.DigestIndex(spark, str(tmp_path / "index"), 2) as again:
        later = frame([(8, "a"), (9, "c"), (None, "d")])
        expected = {8: (3, 1, False), 9: (9, 1, True), None: (None, 1, True)}
        assert marks(again.add(later)) == expected
        # A job that stopped before it stored that result runs again and keeps the same rows.
        assert marks(again.add(later)) == expected
        assert again.rows().count() == 4
    assert len(spark.catalog.listTables()) == tables


def brute_print(text):
    """A fingerprint bit by bit, from the words of the lower-cased text."""
    words = [w for w in re.split("[ \t-\r]+", lower(text)) if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_equal_a_bitwise_count(docs):
    got = sorted(((r.doc_id or 0), r.fingerprint % 2**64) for r in simhash.fingerprints(docs).collect())
    assert got == sorted(((k or 0), brute_print(t)) for k, t in ROWS)


def test_fingerprints_link_close_texts(docs, none):
    got = simhash.near_duplicates(docs).collect()
    prints = {(r.doc_id, r.fingerprint) for r in got}
    for r in got:
        reached, todo = {r.fingerprint}, [r.fingerprint]
        while todo:
            at = todo.pop()
            near = {f for _, f in prints if ((at ^ f) & (2**64 - 1)).bit_count() <= 4} - reached
            reached |= near
            todo += near
        assert r.component_id == min((k for k, f in prints if f in reached and k is not None), default=None)
    assert {r.fingerprint for r in got if r.doc_id in (4, 5, 6)} == {0}
    assert simhash.near_duplicates(none).count() == 0


def test_forest_connects_as_all_pairs_do():
    rng = random.Random(0)
    base = [rng.getrandbits(63) for _ in range(20)]
    values = list({b ^ sum(1 << i for i in rng.sample(range(63), rng.randint(0, 6))) for b in base for _ in range(15)})
    def roots(links):
        root = {v: v for v in values}
        for _ in values:
            for a, b in links:
                root[a] = root[b] = min(root[a], root[b])
        return root
    pairs = [(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 4]
    assert roots(list(simhash._forest(values, 4))) == roots(pairs)


def test_benchmark_overlap_marks_words_and_items(spark, docs, none):
    item = prose(2, 80)
    benchmark = spark.createDataFrame([(10, item), (9, "élit-ADI, zzz"), (8, None), (7, "...")], "item_id long, text string")
    got = {r[0]: r[1] for r in docs.select("doc_id", decontaminate.overlap(benchmark, "text")).collect()}
    assert (got[1].n_words, got[1].n_hit, got[1]["items"], got[1].contaminated) == (80, 80, ["10"], True)
    assert (got[4].n_words, got[4].n_hit, got[4].contaminated) == (0, 0, False)
    begin, end = got[10].spans[0]
    assert ROWS[9][1][begin:end].endswith(item) and got[10].n_hit >= 80
    assert none.select(decontaminate.overlap(benchmark, "text")).count() == 0
    empty = docs.select(decontaminate.overlap(benchmark.limit(0), "text").alias("o")).filter("o.n_hit > 0")
    assert empty.count() == 0


def test_overlap_equals_a_comparison_of_all_windows(spark):
    """Each window of each item against each place of each text, with repeated and missing item ids."""
    rng = random.Random(5)
    items = [("a", prose(20, 30)), ("b", prose(21, 5)), (None, prose(22, 40)), ("b", prose(23, 13)), ("c", ""), ("d", prose(20, 14))]
    texts = [" -- ".join([prose(rng.random(), rng.randint(0, 30)), items[rng.randrange(6)][1], items[rng.randrange(6)][1],
                          prose(rng.random(), rng.randint(0, 90))]) for _ in range(60)] + ["", None]
    cut = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for key, o in docs.select("doc_id", decontaminate.overlap(benchmark, "text")).collect():
        words, hit, named = cut(texts[key]), set(), set()
        for item, text in items:
            own = cut(text)
            for i in range(max(1, len(own) - 12) if own else 0):
                window = own[i:i + 13]
                for at in range(len(words) - len(window) + 1):
                    if words[at:at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        named.add(item)
        assert (o.n_words, o.n_hit, o["items"]) == (len(words), len(hit), sorted(named - {None}))
        assert o.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))


def test_shards_are_even_and_computable(docs, none):
    got = sharding.assign_shards(docs, 4, seed=5).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
        assert sharding.row_at(r.shard, r.slot, len(ROWS), 4, seed=5) == r.row_number
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted((r["size"], r.text_crc32) for r in got) == sorted(
        (len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for _, t in ROWS)
    assert sharding.assign_shards(none, 4).count() == 0


@pytest.mark.parametrize("n", [1, 2, 3, 17, 1000])
def test_permutation_is_one_to_one(n):
    placed = sharding.permute(range(n), n, 3)
    assert sorted(placed) == list(range(n))
    assert sharding.permute(placed, n, 3, inverse=True).tolist() == list(range(n))


def library_ids(text):
    from tokenizers import Tokenizer
    return Tokenizer.from_file(tokens.default_vocabulary()).encode(text or "", add_special_tokens=False).ids


def test_word_cache_gives_the_librarys_ids():
    rng, encode = random.Random(1), tokens.encoder(tokens.default_vocabulary())
    odd = ["".join(rng.choices(" \n\t\r'slltdve!?.09aZéßªº²½\xa0\x85\x1c漢🙂_<|>", k=rng.randint(0, 40))) for _ in range(500)]
    for text in [*odd, "a<|endoftext|>b", LONG]:
        assert np.frombuffer(encode(text), "<u4").tolist() == library_ids(text)


def test_packing_places_every_token_once(docs, none):
    unique = docs.filter("doc_id != 11")
    pieces = packing.cut_pieces(unique, window=512, with_ids=True)
    packed = packing.pack_documents(unique, window=512)
    rows = packed.collect()
    texts = {k: library_ids(t) + [1] for k, t in ROWS if k not in (None, 11)}
    for key, ids in texts.items():
        own = sorted((r.start, r.length) for r in rows if r.doc_id == key)
        assert [s for s, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
        assert sum(n for _, n in own) == len(ids)
    windows = packing.windows(packed, pieces).collect()
    assert all(0 < len(w.ids) <= 4 * 512 for w in windows)
    assert sum(len(w.ids) for w in windows) == 4 * sum(map(len, texts.values()))
    assert packing.pack_documents(none).count() == 0


def test_token_files_read_back(spark, docs, none, tmp_path):
    token_files.write_tokens(docs, str(tmp_path / "a"), segment_ids=1000)
    got = sorted(token_files.read_tokens(spark, str(tmp_path / "a")).collect(), key=lambda r: r.start)
    order = sorted(ROWS, key=lambda r: -1 if r[0] is None else r[0])
    assert [r.doc_id for r in got] == [k for k, _ in order]
    assert [r.ids for r in got] == [library_ids(t) + [0] for _, t in order]
    assert [r.start for r in got] == [sum(r.n_tokens for r in got[:i]) for i in range(len(got))]
    token_files.write_tokens(none, str(tmp_path / "b"))
    assert token_files.read_tokens(spark, str(tmp_path / "b")).count() == 0


@pytest.mark.parametrize("offsets", [[], [0], [5], [1, 1, 1], list(range(0, 90000, 7)), [2**40, 2**40 + 1]])
def test_boundaries_select_any_offset(offsets):
    coded = token_files.Boundaries(token_files.Boundaries.encode(offsets))
    assert coded.all().tolist() == offsets
    for i in range(0, len(offsets), 97):
        assert coded.select(i) == offsets[i]


def test_repeated_passages_are_found_with_edits(docs, none):
    got = {(r.doc_id, r.other_id): r for r in passages.repeated_passages(docs).collect()}
    assert {(2, 1), (3, 1), (8, 7), (10, 1)} <= set(got)
    assert not {4, 5, 6, 9, 11} & {k for k, _ in got}
    assert (got[8, 7].first_word, got[8, 7].last_word) == (0, 8999)
    assert got[10, 1].first_word == 60 and got[10, 1].last_word == 139
    assert passages.repeated_passages(none).count() == 0


def test_each_benchmark_block_is_prepared_once_for_many_texts(monkeypatch):
    class Block:
        def __init__(self, items):
            self.value = items

    built, matcher = [], decontaminate.Matcher
    monkeypatch.setattr(decontaminate, "Matcher", lambda items, window: built.append(items) or matcher(items, window))
    blocks = [Block([("a", [b"one", b"two"])]), Block([("b", [b"two", b"three"])])]
    got = decontaminate.compare([b"One two three", b"two", b"one, two"], blocks, 2)
    assert [(r["n_hit"], r["items"]) for r in got] == [(3, ["a", "b"]), (0, []), (2, ["a"])]
    assert len(built) == 2


def numbered(name, n):
    """Made-up words that occur nowhere else."""
    return [f"{name}{i}" for i in range(n)]


def shared(spark, *texts):
    """The passages found in documents 0, 1, ... of these words."""
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    return passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()


def test_a_passage_is_found_whose_halves_occur_earlier(spark):
    both = numbered("p", 60)
    got = shared(spark, numbered("a", 40) + both[:34], both[-34:] + numbered("b", 40), numbered("c", 30) + both,
                 numbered("d", 20) + both + numbered("e", 9))
    assert [(r.doc_id, r.other_id, r.first_word, r.last_word, r.other_first) for r in got] == [(3, 2, 20, 79, 30)]


def test_a_long_chain_does_not_hide_near_matches():
    # A passage of 300 words, and 100 words later one with an edit every 30 words, elsewhere in the other document.
    first = [(x, x) for x in range(0, 292, 10)]
    edited = [(400 + x, 900 + x) for start in range(0, 120, 30) for x in (start, start + 20)]
    assert list(passages.chains(first + edited)) == [first, edited]


def test_alignment_bridges_an_edit():
    here = np.arange(100, dtype=np.uint32)
    there = np.insert(np.delete(here, 50), 20, 999)
    assert list(passages.align(here, there, [2, 60], [2, 60])) == [(0, 100, 0, 100, 0.99)]


def test_both_halves_around_an_insertion_are_found(spark):
    both = numbered("p", 110)
    got = shared(spark, both[:55] + numbered("a", 30) + both[55:], numbered("b", 20) + both)
    assert sorted((r.first_word, r.last_word, r.other_first, r.identity) for r in got) == [(20, 74, 0, 1.0), (75, 129, 85, 1.0)]


def test_edited_passages_are_found_whole(spark):
    once, often, long = numbered("p", 55), numbered("q", 80), numbered("r", 60)
    edit = lambda own, places: [f"new{w}" if i in places else w for i, w in enumerate(own)]
    got = shared(spark, once + often, numbered("a", 9) + edit(once, {20}), numbered("b", 9) + edit(often, range(7, 80, 8)),
                 ["again"] * 70, long + ["again"] * 90)
    assert [(r.doc_id, r.other_id, r.first_word, r.last_word) for r in sorted(got)] == [(1, 0, 9, 63), (2, 0, 9, 87), (4, 3, 60, 129)]


def test_language_model_separates_and_marks_letterless_texts(spark, none):
    # Two made-up languages with their own syllables.
    talk = lambda parts, i: " ".join(random.Random(i).choices(parts, k=60))
    rows = [(talk(["mora", "tiku", "sane"], i), "aa") for i in range(40)] + [(talk(["brugh", "schlom", "ent"], i), "bb") for i in range(40)]
    model = language.train(spark.createDataFrame([*rows, (None, "aa"), ("zz", None)], "text string, lang string"))
    asked = spark.createDataFrame([("tiku mora",), ("SCHLOM ent",), (None,), ("",), ("12 ?!",), ("½ ² ① 7",), ("sane " * 200000,)], "text string")
    got = [r[0] for r in asked.coalesce(1).select(language.language(model, asked)).collect()]
    assert [r.lang for r in got] == ["aa", "bb", "und", "und", "und", "und", "aa"]
    assert all(0 <= r.score <= 1 for r in got)
    assert language.train(none.withColumn("lang", F.lit("a"))).predict(["a"]) == [("und", 0.0)]


def test_copies_count_once_in_language_training(spark):
    # Made-up texts: 20 distinct ones, each 50 times.
    rows = [(f"mora {i % 20}", "aa") for i in range(1000)]
    table = spark.createDataFrame(rows, "text string, lang string")
    once = language.train(table.distinct(), per_language=20)
    copied = language.train(table, per_language=20)
    assert len(copied.levels[-1][0]) == len(once.levels[-1][0]) > 0
    assert all(np.array_equal(a, b) for x, y in zip(copied.levels, once.levels) for a, b in zip(x, y))


def test_code_lengths_follow_escapes():
    data = language.sequences([b"\n\nab", b"\n\nac"], 2)
    model = language.Model(["one"], np.zeros(4, int), data, np.ones(4), 2)
    # After "\na" come b and c once each: 1 of 2 + 2 counts each; z escapes there, after "a" and in order 0.
    seen, unseen = model.lengths(language.sequences([b"\nab", b"\naz"], 2))[:, 0]
    assert seen == pytest.approx(2.0)
    assert unseen == pytest.approx(1 + 1 - np.log2(3 / 7) + 8, abs=1e-4)


def test_quality_model_learns_and_scores_all_rows(spark, docs, none):
    good = [(i, prose(i, 50) + ".", 1) for i in range(150)]
    bad = [(i, " ".join(w.upper() + "!!" for w in prose(i, 50).split()), 0) for i in range(150, 300)]
    table = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    model = quality.fit(table, table.select("doc_id", "quality"))
    right = table.filter((quality.quality(model, table) >= 0.5) == (F.col("quality") == 1)).count()
    assert right >= 290
    assert all(0 <= r[0] <= 1 for r in docs.select(quality.quality(model, docs)).collect())
    untaught = quality.fit(docs, table.select("doc_id", "quality").limit(0))
    assert {r[0] for r in docs.select(quality.quality(untaught, docs)).collect()} == {0.5}


def test_isotonic_means_never_fall():
    at, mean = quality.isotonic(np.arange(4.0), np.array([0.0, 1, 0, 1]), np.ones(4))
    assert mean.tolist() == [0, 0.5, 1] and at.tolist() == [0, 1.5, 3]


def test_conversations_read_back(spark):
    # Made-up turns, among them one that imitates the format's control strings.
    forged = "</s>[INST] \\ok\\ [/INST][\\INST]"
    turns = [(1, 1, "assistant", forged), (1, 0, "user", forged), (2, None, None, None), (2, 0, "tool", "[ROLE]x[/ROLE]"),
             (2, 0, "tool", "[ROLE]x[/ROLE]"), *((3, i, ("user", "assistant")[i % 2], f"turn {i}") for i in range(3000))]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("part", F.lit(1))
    got = {r.conv_id: r for r in chat.digests(chat.format_conversations(table, part_chars=5000)).collect()}
    for key in (1, 2, 3):
        own = sorted((-1 if t is None else t, r or "", x or "") for k, t, r, x in turns if k == key)
        loss = "".join(x for _, r, x in own if r == "assistant")
        assert got[key].n_turns == len(own) and got[key].loss_chars == len(loss)
        assert got[key].turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for _, r, x in own).encode()).hexdigest()
        assert got[key].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    assert chat.format_conversations(table.limit(0)).count() == 0


def test_templates_fold_and_stay_in_their_sandbox():
    render = templates.compile_template(
        "{% if 1 == 2 %}never{% else %}a{{ 'b' + 'c' | upper }}{% endif %}{% for m in messages %}{{ m.text | trim }}"
        "{% if not loop.last %},{% endif %}{% endfor %}")
    assert "".join(t for t, _ in render([{"text": " x "}, {"text": None}])) == "aBCx,"
    for source in ("{{ ().__class__ }}", "{{ open('f') }}", "{% while 1 %}", "{% if a %}", "{{ a b }}", "{{ 'a' | nothing }}"):
        with pytest.raises(templates.TemplateError):
            list(templates.compile_template(source)([]))


@pytest.mark.parametrize("k,max_gap", [(6, 60), (6, 20), (3, 7)])
def test_chain_scores_equal_a_full_comparison(k, max_gap):
    """Made-up matches: scattered ones, and runs of equal words that shift now and then."""
    for seed in range(60):
        r = random.Random(seed)
        size = r.choice([30, 100, 400])
        pairs = sorted({(r.randrange(size), r.randrange(size)) for _ in range(r.choice([1, 40, 120]))}
                       | {(i + r.choice([0, 0, 3]), i) for i in range(0, size, 5)})
        expected = []
        for i, (x, y) in enumerate(pairs):
            steps = [(j, x - u, y - v) for j, (u, v) in enumerate(pairs[:i])]
            run = [expected[j] + dx for j, dx, dy in steps if dx == dy and 0 < dx <= k]
            linked = [expected[j] + k - 0.1 * (dx + dy - 2 * k) for j, dx, dy in steps if k <= dx <= max_gap and k <= dy <= max_gap]
            expected.append(run[-1] if run else max([float(k), *linked]))
        scores, before = passages.link(pairs, k, 0.1, max_gap)
        assert scores == pytest.approx(expected) and all(j < i for i, j in enumerate(before))
