"""Corpus operators on small made-up rows: brute-force versions, round trips and odd input."""

import os
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from farelake.llm import (components, deobfuscate, exact_dedup, fuse, jobs, language, mixing, neighbours, packing,
                          sharding, simhash, surrogates, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, row int"
LONG = "word " * 30_000
#: Made-up rows: nulls, empty and blank texts, copies, a repeated row, a very long text, clashing columns.
ROWS = [(1, "a  b\tc", "en", "s1"), (2, "a b c", "en", "s1"), (3, None, "en", "s2"), (4, "", None, None), (5, " \n", "de", "s2"),
        (6, LONG, "en", "s1"), (6, LONG, "en", "s1"), (None, "lost id", "en", None), (7, "a b c", None, "s3"), (8, "x y z w v", "fr", "s3")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(*r, len(r[1] or ""), "mine", 7) for r in ROWS], SCHEMA)


@pytest.fixture(scope="module")
def none(odd):
    return odd.limit(0)


def test_fuse_filter_holds_every_key():
    draw = np.random.default_rng(3)
    for n in (0, 1, 2, 50, 5000):
        keys = draw.integers(-2**63, 2**63 - 1, n)
        held = fuse.build(keys)
        assert fuse.contains(held, keys).all()
        assert fuse.contains(held, draw.integers(-2**63, 2**63 - 1, 20000)).mean() < 0.02


@pytest.mark.parametrize("digest", [exact_dedup.text_digest, lambda t: F.pmod(F.xxhash64(t), F.lit(2)).cast("string")])
def test_exact_groups(odd, digest):
    """Also with a digest that different texts share: the byte check then tells them apart."""
    got = exact_dedup.exact_groups(odd, digest=digest).collect()
    groups = defaultdict(list)
    for i, text, *_ in ROWS:
        groups[" ".join(("|" + (text or "").translate({9: 32, 10: 32}) + "|").split())].append(i)
    want = {i: (min((x for x in g if x is not None), default=None), len(g)) for g in groups.values() for i in g}
    assert {r.doc_id: (r.keep_id, r.group_size) for r in got} == want
    assert all(r.kept == (r.doc_id == r.keep_id) for r in got)


def test_dropping_exact_copies_keeps_columns(odd, none):
    kept = exact_dedup.drop_exact_duplicates(odd)
    assert kept.dtypes == odd.dtypes
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 3, 5, 6, 8]
    assert exact_dedup.drop_exact_duplicates(none).isEmpty()


def test_near_duplicates_against_all_pairs(spark, none):
    draw = np.random.default_rng(5)
    base = [int(x) for x in draw.integers(0, 2**63, 40)]
    prints = {x ^ sum(1 << int(b) for b in draw.choice(64, k, replace=False)) for x in base for k in (0, 1, 3, 4, 5, 8)}
    signed = [x - 2**64 if x >= 2**63 else x for x in prints]
    edges = simhash.links(spark.createDataFrame([(x,) for x in signed], "fingerprint long"), 4)
    roots = {r.node: r.root for r in components.components(edges).collect()}
    group = {x: {x} for x in signed}
    for a in signed:
        for b in signed:
            if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 4 and group[a] is not group[b]:
                group[a] |= group[b]
                for x in group[b]:
                    group[x] = group[a]
    assert {x: roots.get(x, x) for x in signed} == {x: min(group[x]) for x in signed}
    assert simhash.near_duplicates(none).isEmpty()


def test_near_duplicates_of_odd_rows(odd):
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(odd).collect()}
    assert got == {1: 1, 2: 1, 7: 1, 3: 3, 4: 3, 5: 3, 6: 6, None: None, 8: 8}
    assert simhash.drop_near_duplicates(odd).dtypes == odd.dtypes


def test_first_fit_decreasing_equals_the_plain_search():
    lengths = np.random.default_rng(1).integers(1, 60, 300)
    bins, offsets = packing.first_fit_decreasing(lengths, 100)
    free = []
    for i in np.argsort(-lengths, kind="stable"):
        at = next((b for b, room in enumerate(free) if room >= lengths[i]), len(free))
        if at == len(free):
            free.append(100)
        assert (bins[i], offsets[i]) == (at, 100 - free[at])
        free[at] -= lengths[i]


def test_packed_ids_are_the_tokenizers(spark, none):
    from tokenizers import Tokenizer

    texts = [None, "", "Hello, World. isn't it?", "ÉTÉ été été ΑΣ ß x", "a\x1cb <|endoftext|> 12,5.", "Wort. " * 3000, "it's, 'tis."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = packing.pack(docs, jobs.word_tokenizer(), with_ids=True).collect()
    tokenizer = Tokenizer.from_file(jobs.word_tokenizer())
    for i, text in enumerate(texts):
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        pieces = sorted((r for r in got if r.doc_id == i), key=lambda r: r.start)
        assert [x for r in pieces for x in r.ids] == want and pieces[0].doc_tokens == len(want)
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in pieces)
    for sequence in {r.sequence_id for r in got}:
        ends = 0
        for r in sorted((r for r in got if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == ends
            ends += r.length
        assert ends <= 4096
    assert packing.pack(none, jobs.word_tokenizer()).isEmpty()


def test_ids_of_any_letters_and_signs():
    """Words with all kinds of letters before signs, against the tokenizer itself."""
    ids = packing.chunk_ids(jobs.word_tokenizer())
    draw = np.random.default_rng(9)
    letters = list("aBzİıßẞÉéΣςǅŉﬁЖжاम한中ªⅣ½'’-.,,..  \n\u0307\u00a0\u2028") + [chr(c) for c in draw.integers(0x80, 0x2FFF, 300)]
    texts = ["TARİHİ.", "Evİ, yolu", "B\u0958.'", *("".join(draw.choice(letters, draw.integers(1, 12))) for _ in range(20_000))]
    for text, got in zip(texts, ids.encode(texts), strict=True):
        want = ids.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(got, "<u4").tolist() == want, text


def test_a_word_is_encoded_once_for_all_its_forms():
    ids, asked = packing.ChunkIds(jobs.word_tokenizer()), []

    class Model:
        def tokenize(self, word):
            asked.append(word)
            return ids.tokenizer.model.tokenize(word)

    ids.model = Model()
    texts = ["harbour Harbour HARBOUR!! harbour,&&&", "", "harbour. " * 3, "&&& Été été ÉTÉ???"]
    got = [np.frombuffer(x, "<u4").tolist() for x in ids.encode(texts)]
    assert got == [ids.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert len(asked) == 2


def test_long_and_short_texts_are_encoded_in_portions(spark):
    texts = ["ab " * n for n in (0, 1, 900_000, 2, 0, 3)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = {r.doc_id: r.doc_tokens for r in packing.cut_documents(docs, jobs.word_tokenizer()).collect()}
    assert got == {0: 1, 1: 2, 2: 900_001, 3: 3, 4: 1, 5: 4}


def test_few_texts_at_a_time_are_python_strings(monkeypatch):
    """A text with one emoji takes four bytes a character as a Python string: 80 MB for these 20 MB."""
    batch = pa.RecordBatch.from_pydict({"doc_id": range(200), "text": ["harbour " * 12_500 + "\N{SHIP}"] * 200})

    class Docs:
        def select(self, *columns):
            return self

        def mapInArrow(self, cut, schema):
            return cut(iter([batch]))

    monkeypatch.setattr(packing.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0))
    tracemalloc.start()
    try:
        pieces = sum(out.num_rows for out in packing.cut_documents(Docs(), jobs.word_tokenizer(), with_ids=True))
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert pieces == 200 * 4 and most < 50e6
    assert not packing.chunk_ids(jobs.word_tokenizer())  # a worker keeps the tokenizer, not the chunks


def test_targets_fill_up_in_turn(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 500), (None, 0), ("d", 1)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    want, weights, total = {}, {"a": 5, "b": 2, "c": 1, "d": 5, None: 2}, 1511
    size = {"a": 10, "b": 1000, "c": 500, "d": 1, None: 0}
    while True:  # the excess is shared again until no source is above its limit
        left = total - sum(want.values())
        rest = [s for s in size if s not in want]
        share = {s: left * weights[s] / sum(weights[x] for x in rest) for s in rest}
        over = [s for s in rest if share[s] > 3 * size[s]]
        if not over:
            break
        want |= {s: 3.0 * size[s] for s in over}
    assert got == pytest.approx(want | share)


def test_mix_meets_its_targets(spark, odd, none):
    rows = [(i, "w " * (i % 37), f"s{min(i % 9, 4)}") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got, taken = mixing.mix(docs).collect(), Counter()
    assert len(got) == 3000 and got and sorted(got) == sorted(mixing.mix(docs.repartition(3)).collect())
    for r in got:
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 3 * r.size
    assert all(abs(taken[r.source] - r.target) <= 1 for r in got)
    texts = mixing.mixed_documents(docs)
    assert texts.dtypes == docs.dtypes
    words = {r.source: r.n for r in texts.groupBy("source").agg(F.sum(mixing.word_count(F.col("text"))).alias("n")).collect()}
    assert all(abs(words[s] - n) < 37 for s, n in taken.items() if n)  # at most one text more or less
    assert texts.exceptAll(docs.unionByName(docs).unionByName(docs)).isEmpty()  # whole texts, three times at most
    assert mixing.mix(odd).count() == len(ROWS) and mixing.mix(none).isEmpty() and mixing.mixed_documents(none).isEmpty()


def test_shards_are_even_and_keep_copies_together(spark, odd, none):
    rows = [(i, "same" if i % 3 == 0 else "t" * (i % 90) + str(i % 700)) for i in range(4000)]  # one text has a third of all rows
    got = sharding.shard(spark.createDataFrame(rows, "doc_id long, text string")).toPandas()
    size, count = got.groupby("shard")["size"].sum(), got.groupby("shard")["slot"].agg(["min", "max", "nunique", "size"])
    assert len(size) == 8 and size.max() <= 1.02 * size.min()
    assert (count["min"] == 0).all() and (count["max"] + 1 == count["size"]).all() and (count["nunique"] == count["size"]).all()
    parts = got[got["text_crc32"] != zlib.crc32(b"same")].groupby(["text_crc32", "size"])["shard"].nunique()
    assert (parts == 1).all()
    assert sharding.shard(odd).count() == len(ROWS) and sharding.shard(none).isEmpty()


def test_restored_words(spark):
    docs = spark.createDataFrame([("the idiot is a moron and the word is mine " * 20,)], "text string")
    restorer = deobfuscate.Restorer(deobfuscate.log_probabilities(deobfuscate.character_counts(docs)))
    for hidden, word in (("1d10t", "idiot"), ("i.d.i.o.t", "idiot"), ("idiooot", "idiot"), ("m0r0n!", "moron"), ("word", "word")):
        assert restorer.words(hidden) == [word]
    assert restorer.spelled("the i d i o t here") == ["idiot"]


def test_restored_words_in_long_chunks_pairs_and_signs(spark):
    # made-up disguises
    docs = spark.createDataFrame([("the stupid idiot is a moron and the letter is all mine " * 20,)], "text string")
    restorer = deobfuscate.Restorer(deobfuscate.log_probabilities(deobfuscate.character_counts(docs)))
    for join in "-_":
        assert "idiot" in restorer.words(join.join(["the", "word", "is", "mine"] * 5 + ["1d10t"] + ["and", "the", "letter"] * 5))
    for hidden, word in (("idiiot", "idiot"), ("stuupid", "stupid"), ("letter", "letter"), ("all", "all")):
        assert restorer.words(hidden) == [word]
    assert restorer.spelled("the s t u p ! d here") == ["stupid"] and restorer.spelled("$ t u p 1 d") == ["stupid"]
    assert len(restorer.words("1d10t-" * 20_000)) > 1


def test_toxicity_on_held_out_documents(spark, odd, none):
    draw = np.random.default_rng(2)
    words = ["".join(draw.choice(list("abdeimnorst"), 4)) for _ in range(300)]
    rows = []
    for i in range(1500):  # made-up texts; a fifth holds one of three bad words, some of them disguised
        text = list(draw.choice(words, 30))
        if i % 5 == 0:
            text[int(draw.integers(30))] = ["gromk", "blarf", "gr0mk", "b l a r f"][int(draw.integers(4))] if i > 300 else ["gromk", "blarf"][i % 2]
        rows.append((i, " ".join(text), int(i % 5 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs, docs.select("doc_id", "toxic"))
    got = toxicity.score(docs, model, "toxic").where(toxicity.held_out()).toPandas()
    assert ((got["score"] >= 0.5) == (got["toxic"] == 1)).mean() > 0.97
    assert {r.doc_id for r in toxicity.drop_toxic(odd, model).collect()} == {r[0] for r in ROWS}
    nothing = toxicity.fit(odd, docs.select("doc_id", "toxic").limit(0))
    assert toxicity.score(odd, nothing).agg(F.max("score")).first()[0] < 0.01 and toxicity.drop_toxic(none, model).isEmpty()


def test_forward_algorithm_sums_all_segmentations():
    pieces = language.Pieces(["a", "b", "ab", "ba", "▁", "▁a", "aba"])
    counts = np.random.default_rng(0).random((len(pieces.names), 2))
    model = language.Model(pieces, ["x", "y"], counts, np.ones(2))
    p = dict(zip(pieces.names, model.p))

    def total(word):
        return 1.0 if not word else sum(p[word[:n]] * total(word[n:]) for n in range(1, len(word) + 1) if word[:n] in p)

    words = ["▁abab", "▁a", "▁baba"]
    assert np.allclose(model.word_scores(words), np.log([total(w) for w in words]), atol=1e-4)


def test_long_words_and_pieces_are_not_cut():
    names = ["a", "b", "▁", "ab" * 9, "▁" + "ba" * 7]
    pieces = language.Pieces(names)
    model = language.Model(pieces, ["x"], np.random.default_rng(1).random((len(names), 1)), np.ones(1))
    p = {n: float(model.p[i, 0]) for i, n in enumerate(pieces.names)}
    words = ["▁" + "ba" * n + end for n in (3, 14, 40, 700) for end in ("", "b")]
    for word, score in zip(words, model.word_scores(words)[:, 0]):
        logs = [0.0]  # of the sums over all segmentations up to each letter
        for end in range(1, len(word) + 1):
            ways = [logs[end - len(n)] + np.log(q) for n, q in p.items() if word[:end].endswith(n)]
            logs.append(np.logaddexp.reduce(ways))
        assert score == pytest.approx(logs[-1], rel=1e-4, abs=1e-3)


def test_texts_without_letters_have_no_language():
    assert [language.words_of(t) for t in ("½ ² ① 7_", "x²y Ab", None, "Straße")] == [[], ["▁x", "▁y", "▁ab"], [], ["▁straße"]]


def test_languages_of_held_out_documents(spark, sf01, odd, none):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    model = language.fit(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    got = language.identify(docs, model).join(docs.select("doc_id", "lang"), "doc_id").where(language.held_out())
    assert got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    assert {r.doc_id for r in language.identify(odd, model).collect() if r.lang_pred == "und"} == {3, 4, 5}
    assert language.identify(none, model).isEmpty()


def test_surrogates(spark, odd, none):
    # made-up personal data
    text = "Call +1 (414) 555-7134 or 414-555-7134, Mrs Ada Quill, card 4111 1111 1111 1111, x.y@mail.example.com, 10.1.2.3; Mr Quill"
    docs = spark.createDataFrame([(1, text), (2, "again 10.1.2.3 and 10.1.2.4"), (3, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in surrogates.replace_entities(docs, b"key").collect()}
    old, new = ([m[0] for m in surrogates.PATTERN.finditer(t)] for t in (text, got[1].text))
    assert len(old) == len(new) == 7 == got[1].replaced and not set(old) & set(new)
    assert new[0].startswith("+1 (") and new[0][4:].replace(") ", "-") == new[1]  # one number in two forms
    assert new[2].startswith("Mrs ") and new[3].count(" ") == 3
    assert new[5] in got[2].text and len(set(surrogates.PATTERN.findall(got[2].text))) == 2 and got[3].text is None
    assert surrogates.replace_entities(odd, b"key").drop("replaced").dtypes == odd.dtypes
    assert surrogates.replace_entities(none, b"key").isEmpty()


def test_persons_stay_the_same_without_their_title(spark):
    # made-up names
    text = "Quill? Mrs Ada Quill called. Ada Quill said so, QUILL's car left. Ada-Quill, a quill, Quills; Mrs Quill's House, Mr Tom Lee Marsh, Marsh"
    row = surrogates.replace_entities(spark.createDataFrame([(1, text)], "doc_id long, text string"), b"key").first()
    given, family = row.text.split("Mrs ")[1].split(" called")[0].split()
    tom, marsh = row.text.split("Mr ")[1].split(",")[0].split()
    assert row.text == (f"{family}? Mrs {given} {family} called. {given} {family} said so, {family.upper()}'s car left. "
                        f"{given}-{family}, a quill, Quills; Mrs {family}'s House, Mr {tom} {marsh}, {marsh}")
    assert row.replaced == 9 and not {given, family, tom, marsh} & {"Ada", "Quill", "Tom", "Lee", "Marsh"}


def test_persons_of_one_family_stay_two(spark):
    # made-up names
    text = "Mr Tom Quill and Mr Bob Quill met Mrs Quill. Bob Quill left; Dr. Ada Lee and Prof. Dr. Tom Lee stayed."
    row = surrogates.replace_entities(spark.createDataFrame([(1, text)], "doc_id long, text string"), b"key").first()
    tom, bob, ada = (re.search(p, row.text)[1] for p in (r"Mr (\w+) \w+ and", r"and Mr (\w+) ", r"Dr\. (\w+) \w+ and"))
    quill, lee = row.text.split()[2], row.text.split(" and Prof.")[0].split()[-1]
    assert row.text == (f"Mr {tom} {quill} and Mr {bob} {quill} met Mrs {quill}. {bob} {quill} left; "
                        f"Dr. {ada} {lee} and Prof. Dr. {tom} {lee} stayed.")
    assert len({tom, bob, ada, quill, lee, "Tom", "Bob", "Ada", "Quill", "Lee"}) == 10


@pytest.mark.parametrize("name", ["Νίκος Παππάς", "Иван Петров", "王小明", "김민준", "Éva Nagy"])
def test_names_keep_their_script(name):
    for e in surrogates.mentions(f"Mr {name} came")[0][2].values():
        for attempt in (0, 9):
            new = surrogates.canonical_surrogate(b"key", *e, attempt)
            assert {surrogates.script_of(c) for c in new} == {surrogates.script_of(name)} and new.casefold() != e[1].rstrip("+-")


def test_phone_numbers_in_any_grouping():
    # made-up numbers; those of a row are one number
    for row in (["+14145557134", "4145557134", "+1 (414) 555-7134", "414-555-7134", "14145557134", "1 414 555 7134"],
                ["+49 30 12345678", "+493012345678", "030 12345678", "(030) 12345678", "030/12345678", "+49 (0)30 12345678", "0049 30 12345678"],
                ["+33 6 12 34 56 78", "06 12 34 56 78", "+33612345678"], ["98765 43210", "+91 98765 43210"]):
        found = [surrogates.mentions(f"call {n}, or 12 others") for n in row]
        assert [[(a, b) for a, b, _ in f] for f in found] == [[(5, 5 + len(n))] for n in row]
        assert len({f[0][2].value for f in found}) == 1 and {f[0][2].kind for f in found} == {"phone"}
    for other in ("1700000000", "202603011230", "53202-1234", "3.1415926535", "12345678", "ab4145557134", "4145557134cd", "10000 20000"):
        assert not surrogates.mentions(f"see {other} there")


def test_dates_are_no_phone_numbers(spark):
    text = "On 2026-03-01, 01.03.2026 and in 1999-2004, 12 34 people"
    row = surrogates.replace_entities(spark.createDataFrame([(1, text)], "doc_id long, text string"), b"key").first()
    assert (row.text, row.replaced) == (text, 0)


def test_surrogates_stay_distinct_where_values_are_short(spark):
    # made-up names and numbers; the numbers fill most of what their length allows
    names = [("person", f"name{i}-", i) for i in range(3000)]
    numbers = [("phone", str(i), i) for i in range(100, 1000)]
    found = spark.createDataFrame(names + numbers, "kind string, value string, doc_id long")
    tried = {(r.kind, r.value): r.attempt for r in surrogates.attempts(found, b"k").collect()}
    new = [surrogates.canonical_surrogate(b"k", kind, value, tried.get((kind, value), 0)).split()[-1] for kind, value, _ in names + numbers]
    assert len(set(new)) == len(new) and not set(new) & {value for _, value, _ in numbers}


def test_taken_surrogates_are_drawn_again(spark):
    found = spark.createDataFrame([("ip", f"10.0.{i // 250}.{i % 250}", i) for i in range(300)], "kind string, value string, doc_id long")
    taken = surrogates.canonical_surrogate(b"k", "ip", "10.0.0.1")
    again = surrogates.attempts(found.union(spark.createDataFrame([("ip", taken, 1)], found.schema)), b"k").collect()
    assert ("ip", "10.0.0.1") in {(r.kind, r.value) for r in again}


def test_neighbours_against_all_pairs(spark):
    draw = np.random.default_rng(6)
    x = draw.normal(size=(1500, 16)).astype("f4")
    x[100:400] = x[7]  # a fifth are copies
    rows = [(i, [float(v) for v in r]) for i, r in enumerate(x)]
    rows += [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [1.0]), (5004, [None] * 16), (7, rows[7][1])]
    got = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0).collect()
    found, exact = defaultdict(list), x.astype(float) @ x.astype(float).T
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        found[r.query_id].append(r.vec_id)
        assert r.score == pytest.approx(exact[r.query_id, r.vec_id], abs=1e-12)
    want = {q: [i for i in np.lexsort((np.arange(1500), -exact[q])) if i != q][:20] for q in range(0, 1500, 20)}
    assert found.keys() == want.keys() and all(len(f) == 20 for f in found.values())
    assert np.mean([len(set(found[q]) & set(want[q])) / 20 for q in want]) > 0.9
    few = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [2.0])], "vec_id long, embedding array<float>")
    assert [(r.vec_id, r.rank) for r in neighbours.nearest(few, F.col("vec_id") == 0).orderBy("rank").collect()] == [(1, 1), (2, 2)]
    assert neighbours.nearest(few.limit(0), F.lit(True)).isEmpty()


def test_pipeline(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    first = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        first = stage(spark, first, sf001)
        assert first.dtypes == docs.dtypes
        break
    assert corpus_pipeline.run(spark, sf001).where("length > 4096").isEmpty()
