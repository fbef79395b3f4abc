"""Text operators against plain loops, on small made-up rows with odd ones among them."""

import base64
import hashlib
import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidemill.llm import bpe, fingerprints, language_model, licenses, mixing, near_duplicates, neighbours, quality, transcripts, url_filter
from tidemill.llm.words import WHITE_SPACE, slices, split_words

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SPACED = r"[^\x20\x09-\x0D]+"
random = np.random.default_rng(5)
VOCABULARY = ["river", "Stone", "été", "日本", "of", "the", "it's", "42", "--", "MIT", "license"]


def sentence(n):
    return " ".join(random.choice(VOCABULARY, n))


BASE = sentence(60)
#: Made-up documents: copies, near copies, nulls, empty, blank, short, very long and repeated rows.
TEXTS = [None, "", " \n\t ", "one", "One", "two words", BASE, BASE, BASE + " more", BASE + " still more words", sentence(20_000), *(sentence(int(n)) for n in random.integers(1, 90, 40))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, f"s{i % 3}" if i % 7 else None, "x") for i, text in enumerate(TEXTS)]
    # Extra columns whose names the operators use themselves.
    return spark.createDataFrame(rows, "doc_id long, text string, source string, id string").repartition(3).persist()


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def words(text):
    return re.findall(SPACED, (text or "").translate(LOWER))


def test_words_equal_a_regular_expression():
    for _, some in slices(pa.array(TEXTS, pa.string()), 300):
        found = split_words(some, WHITE_SPACE)
        body = found.data.tobytes()
        for i, text in enumerate(some.to_pylist()):
            own = range(found.first[i], found.first[i + 1])
            assert [body[found.starts[k] : found.ends[k]].decode() for k in own] == words(text)


def test_near_duplicates_equal_all_pairs(docs):
    got = by_id(near_duplicates.near_duplicates(docs))
    sets = [({tuple(w[i : i + 5]) for i in range(len(w) - 4)} or {tuple(w)}) if (w := words(t)) else set() for t in TEXTS]
    root = list(range(len(TEXTS)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {i: (len(sets[i]), root[i], root[i] == i) for i in got}
    assert len(got) == len(TEXTS)
    kept = near_duplicates.drop_near_duplicates(docs)
    classes = Counter(root[r.doc_id] for r in kept.collect())
    assert kept.columns == docs.columns and classes == dict.fromkeys(root, 1)


def test_rows_are_judged_by_text_whatever_their_id(spark):
    other = sentence(50)
    rows = [(7, BASE), (7, other), (None, BASE), (None, other), (1, BASE), (None, None), (None, "")]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "row long, text string"))
    assert kept.columns == ["row", "text"] and sorted(str(r.text) for r in kept.collect()) == sorted(["", "None", BASE, other])
    assert near_duplicates.drop_near_duplicates(kept.limit(0)).count() == 0


def test_family_in_several_blocks(docs, monkeypatch):
    whole = by_id(near_duplicates.near_duplicates(docs))
    monkeypatch.setattr(near_duplicates, "BLOCK_WEIGHT", 300)
    assert by_id(near_duplicates.near_duplicates(docs)) == whole


#: A tiny made-up vocabulary: all bytes and a few merges.
RANKS = {bytes([i]): i for i in range(256)} | {b"th": 256, b"the": 257, b" the": 258, b"st": 259, b"er": 260, b"'s": 261}


def test_tokens_equal_the_tokeniser_and_decode_to_the_text(docs):
    import tiktoken

    own = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=RANKS, special_tokens={})
    got = by_id(bpe.decode_tokens(bpe.encode_texts(docs, RANKS), RANKS).withColumn("sha", bpe.tokens_sha256("tokens")))
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        expected = own.encode_ordinary(text or "")
        assert got[i].tokens == expected and bytes(got[i].decoded) == (text or "").encode()
        assert got[i].sha == hashlib.sha256(np.array(expected, "<u4").tobytes()).hexdigest()


def test_pre_tokens_equal_the_pattern():
    import regex

    pieces = ["a", " ", "'", "s", "re", "ll", "\n", "\t", "12", "!", "é", "　", "\x1c", "\x85"]
    texts = ["".join(random.choice(pieces, int(n))) for n in random.integers(0, 25, 3000)]
    found = bpe.pre_tokens(pa.array(texts))
    body = found.data.tobytes()
    for i, text in enumerate(texts):
        own = range(found.first[i], found.first[i + 1])
        assert [body[found.starts[k] : found.ends[k]].decode() for k in own] == regex.findall(bpe.PATTERN, text)


def test_quality_separates_held_out_rows(spark):
    # Made-up labels: texts with marks after every word are bad.
    rows = [(i, sentence(40) if i % 2 else sentence(40).replace(" ", "!! "), i % 2) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, truth int")
    labels = docs.filter("doc_id < 300").select("doc_id", F.col("truth").alias("quality")).union(spark.createDataFrame([(1, None)], "a long, b int"))
    model = quality.train_quality(docs, labels)
    scored = quality.score_quality(docs.filter("doc_id >= 300"), model).collect()
    assert all((r.score >= 0.5) == (r.truth == 1) for r in scored)
    assert quality.score_quality(spark.createDataFrame([(None,), ("",)], "text string"), model).distinct().count() == 2
    nothing = quality.train_quality(docs, labels.limit(0))
    assert {r.score for r in quality.score_quality(docs, nothing).collect()} == {0.5}


def test_mix_reaches_targets(docs):
    got = by_id(mixing.mix_sources(docs))
    sizes = {i: len(re.findall(SPACED, t or "")) for i, t in enumerate(TEXTS)}
    assert {i: r.size for i, r in got.items()} == sizes
    assert all(r.taken <= 3 * r.size for r in got.values())
    assert by_id(mixing.mix_sources(docs)) == got
    source = {r.doc_id: r.source for r in docs.collect()}
    targets = {source[i]: r.target for i, r in got.items()}
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))


def test_mix_fills_up_beside_a_very_long_text(spark):
    # Made-up texts: 300 short ones and a very long one in source a, of which half is wanted.
    sizes = [int(n) for n in random.integers(5, 25, 300)] + [3000]
    rows = [(i, "w " * n, "a") for i, n in enumerate(sizes)] + [(1000 + i, "w " * 10, "b") for i in range(sum(sizes) // 20)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string").persist()
    for seed in range(2):
        got = [r for r in mixing.mix_sources(table, weights=(1, 2), seed=seed).collect() if r.doc_id < 1000]
        assert 0 <= got[0].target - sum(r.taken for r in got) < 5


def test_mix_keeps_rows_with_null_and_repeated_ids(spark):
    # Made-up rows: without ids, with one id for different texts, and equal ones.
    rows = [(None, f"none {i}", "a") for i in range(20)] + [(7, f"seven {i}", "a") for i in range(20)] + [(8, "same row", "a")] * 20
    rows += [(100 + i, "x y", "b") for i in range(60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string").persist()
    assert Counter(map(tuple, mixing.repeat_rows(table, weights=(1,)).collect())) == Counter(rows)
    mixed = Counter(map(tuple, mixing.repeat_rows(table, weights=(1, 3)).collect()))
    assert sum(n for row, n in mixed.items() if row[2] == "a") == 30 and sum(mixed.values()) == 120
    assert set(mixed) <= set(rows) and all(n <= 1 for row, n in mixed.items() if row[2] == "a" and row[0] != 8)


def test_targets_equal_clamping_step_by_step(spark):
    sizes, weights = [5, 1000, 40, 0, 7, 300], [3, 1, 2, 5, 1, 2]
    rows = [(f"s{i}", s, w) for i, (s, w) in enumerate(zip(sizes, weights, strict=True))]
    got = by_id(mixing.fill_targets(spark.createDataFrame(rows, "source string, size long, weight int")), "source")
    open_, left, target = set(range(6)), float(sum(sizes)), {}
    while True:
        share = {i: left * weights[i] / sum(weights[k] for k in open_) for i in open_}
        full = {i for i in open_ if share[i] > 3 * sizes[i]}
        if not full:
            break
        for i in full:
            target[i] = 3.0 * sizes[i]
            left -= target[i]
        open_ -= full
    target |= share
    assert [got[f"s{i}"].target for i in range(6)] == pytest.approx([target[i] for i in range(6)])


def test_language_model(docs):
    got = by_id(language_model.score_texts(docs, F.col("doc_id") % 5 != 0))
    learned = Counter(w for i, t in enumerate(TEXTS) if i % 5 for w in [*words(t), None])
    total = sum(learned.values())
    for i, text in enumerate(TEXTS):
        tokens = [*words(text), None]
        base = sum(math.log10((learned[w] + 1) / (total + len(learned) + 1)) for w in tokens)
        assert got[i].base_score == pytest.approx(base) and got[i].train_tokens == total
        assert (got[i].n_tokens, got[i].n_known) == (len(tokens), sum(w in learned for w in tokens))
    none = by_id(language_model.score_texts(docs, F.lit(False)))
    assert all(r.bits_per_byte == pytest.approx(8, abs=0.1) and r.n_known == 0 for r in none.values())


def plain_chance(counts, context, prefix):
    """Weight and chance of a one after the bits ``prefix`` of a byte, by plain recursion over contexts, nearest byte first."""

    def visit(known):
        # Runs are tuples of bytes, nearest first after the byte itself.
        here = {r: n for r, n in counts.items() if r[1 : 1 + len(known)] == known and f"{r[0]:08b}".startswith(prefix)}
        ones = sum(n for r, n in here.items() if f"{r[0]:08b}"[len(prefix)] == "1")
        zeros = sum(here.values()) - ones
        own, estimate = math.gamma(zeros + 0.5) * math.gamma(ones + 0.5) / math.gamma(zeros + ones + 1) / math.pi, (ones + 0.5) / (zeros + ones + 1)
        if len(known) == len(context):
            return own, estimate, zeros + ones
        below = {r[1 + len(known)]: None for r in here}
        weight = 0.5 * own + 0.5 * math.prod(visit((*known, byte))[0] for byte in below)
        _, deeper, seen = visit(context[: len(known) + 1])
        stop = 0.5 * own / weight
        return weight, stop * estimate + (1 - stop) * deeper if seen else estimate, zeros + ones

    return visit(())[1]


def test_context_tree_equals_plain_recursion_and_adds_up_to_one(spark):
    text = [int(x) for x in random.integers(97, 100, 60)]
    counts = Counter(tuple(text[i - back] for back in range(5)) for i in range(4, 60))
    contexts = [(97, 98, 99, 97), (98, 98, 97, 98), (98, 1, 2, 3), (5, 98, 97, 97)]
    asked = {(byte, *context): counts.get((byte, *context), 0) for context in contexts for byte in range(256)}
    table = [(sum(b << 8 * back for back, b in enumerate(r)), n) for r, n in {**counts, **asked}.items()]
    bits = dict(map(tuple, language_model.learn_runs(spark.createDataFrame(table, "run long, n long")).collect()))
    for context in contexts:
        found = {byte: bits[sum(b << 8 * back for back, b in enumerate((byte, *context)))] for byte in range(256)}
        assert sum(2**-x for x in found.values()) == pytest.approx(1)
        for byte in (97, 98, 122):
            word, want = f"{byte:08b}", 0.0
            for k in range(8):
                chance = plain_chance(counts, context, word[:k])
                want -= math.log2(chance if word[k] == "1" else 1 - chance)
            assert found[byte] == pytest.approx(want)


def test_nearest_neighbours(spark):
    vectors = [[float(x) for x in random.normal(size=8)] for _ in range(300)]
    vectors += [vectors[0]] * 20 + [None, [0.0] * 8, [float("nan")] * 8, [None] * 8]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(table, table.filter("vec_id % 50 = 0"), share=4.0, leaves=16).collect()
    good = np.array(vectors[:320])
    unit = good / np.linalg.norm(good, axis=1, keepdims=True)
    for query in range(0, 320, 50):
        near = (unit @ unit[query]).round(12)
        near[query] = -9
        found = sorted((r.rank, r.vec_id) for r in got if r.query_id == query)
        assert [v for _, v in found] == np.lexsort((np.arange(320), -near))[:5].tolist()
    assert {r.query_id for r in got} == set(range(0, 320, 50))


def test_licenses(spark):
    notice = licenses.NOTICES[0].text
    texts = ["The MIT License. mit-license", f"x {notice.upper()} y", " ".join(w for i, w in enumerate(f"a b {notice}".split()) if i != 9), "license mit", None, "General\nPublic License; Apache License"]
    got = by_id(licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    places = {i: [(s.label, s.first_word) for s in r.spans] for i, r in got.items()}
    assert places == {0: [("mit", 1), ("mit", 3)], 1: [("mit", 1)], 2: [("mit", 1)], 3: [], 4: [], 5: [("apache", 3), ("gpl", 0)]}
    assert got[4].n_words == 0 and got[0].n_words == 5


def test_repeated_phrases_are_no_notice(spark):
    notice = licenses.NOTICES[0].text.split()
    changed = " ".join(notice[:8] + ["and", "everyone"] + notice[8:])
    texts = ["to any person obtaining " * 12, " ".join(" ".join(notice[i : i + 5] + ["word"] * 30) for i in range(0, 20, 5)), changed]
    found = by_id(licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [[s.label for s in found[i].spans] for i in range(3)] == [[], [], ["mit"]]


def test_license_names_equal_a_plain_loop(spark):
    rng = np.random.default_rng(11)
    parts = ["mit", "license", "MIT-License", "apache", "general public", "license,", "x", "é"]
    texts = [" ".join(rng.choice(parts, n)) for n in rng.integers(0, 60, 40)]
    found = by_id(licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), licenses.NAMES))
    for i, text in enumerate(texts):
        split = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        want = [(t.label, at) for t in licenses.NAMES for at in range(len(split)) if split[at : at + len(t.text.split())] == t.text.split()]
        assert sorted((s.label, s.first_word) for s in found[i].spans) == sorted(want) and found[i].n_words == len(split)


def test_licenses_row_by_row(spark):
    # Made-up rows: equal ones, and different texts of one length without an id.
    rows = [(1, "general public"), (1, "general public"), (None, "mit license"), (None, "some words"), (2, "mit license"), (2, "mit license")]
    got = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, *(s.label for s in r.spans)) for r in got) == {(1,): 2, (None, "mit"): 1, (None,): 1, (2, "mit"): 2}


def test_fingerprints(docs):
    got = by_id(fingerprints.fingerprint_edits(docs))
    order = sorted(range(len(TEXTS)), reverse=True)
    for place, i in enumerate(order):
        text, following = TEXTS[i] or "", TEXTS[order[(place + 1) % len(order)]] or ""
        edited = text[: len(text) - len(text) // 3] + following[: len(text) // 3]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    assert got[6].fingerprint == got[7].fingerprint and got[7].near_next == 1.0


def test_likeness_equals_sets():
    texts = pa.array([sentence(int(n)) for n in random.integers(0, 600, 60)] + [BASE, BASE + " x"])
    pieces, rows = fingerprints.Pieces(texts), np.arange(len(texts) - 1)
    got = fingerprints.likeness(pieces, rows, pieces, rows + 1)
    sets = [set(pieces.digest[pieces.owner == i].tolist()) for i in range(len(texts))]
    assert got == pytest.approx([len(a & b) / len(a | b) if a | b else 1.0 for a, b in zip(sets, sets[1:], strict=False)])


def test_globs():
    globs = ["*.net/**", "*.example.net/en/**", "**spam**", "a*c", "x" * 70 + "*y"]
    texts = [".net/", ".a.net/b", ".b.org/x.net/", ".www.example.net/en/1", ".net", "no spam here", "abbc", "ab/c", "x" * 75 + "y", "", "é.net/é"]
    plain = [re.compile(re.escape(g).replace(r"\*\*", ".*").replace(r"\*", "[^/]*"), re.S) for g in globs]
    expected = [next((i for i, p in enumerate(plain) if p.fullmatch(t)), -1) for t in texts]
    assert url_filter.first_match(url_filter.compile_globs(globs), pa.array(texts)).tolist() == expected


def test_url_verdicts(spark):
    rules = [url_filter.SiteRule("net", "/", False), url_filter.SiteRule("example.net", "/en/", True)]
    urls = ["http://EXAMPLE.net/en/1?x", "https://a.example.net/de/", "http://spam.org", None, "no scheme", "http://net", "ftp://mynet/en/"]
    got = url_filter.filter_urls(spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "id int, url string, rule string"), rules, ["**spam**"])
    assert [(r.host, r.path, r.rule, r.verdict) for r in got.orderBy("id").collect()] == [
        ("example.net", "/en/1", "example.net/en/", "allow"), ("a.example.net", "/de/", "net/", "block"), ("spam.org", "", None, "block"), ("", "", None, "allow"), ("", "", None, "allow"), ("net", "", None, "allow"), ("mynet", "/en/", None, "allow"),
    ]


def test_transcripts(spark):
    # Made-up chats, one without a speaker name in its last turn.
    chats = ["User: hello there?\nAssistant: Hi.\nHow can I help?\nUser: tell me more", "### Human: what?\n### AI: that\n\n### Human: and?", None, "", "just a line"]
    got = transcripts.parse_transcripts(spark.createDataFrame(list(enumerate(chats)), "conv_id long, text string")).orderBy("conv_id", "turn").collect()
    assert [(r.conv_id, r.role, r.text) for r in got[:6]] == [
        (0, "user", "hello there?"), (0, "assistant", "Hi.\nHow can I help?"), (0, "user", "tell me more"), (1, "user", "what?"), (1, "assistant", "that"), (1, "user", "and?"),
    ]
    assert got[6].conv_id == 4 and got[0].rendered == "<|user|>\nhello there?"


def test_empty_tables(docs):
    none = docs.limit(0)
    for result in (near_duplicates.near_duplicates(none), bpe.encode_texts(none, RANKS), mixing.mix_sources(none), licenses.scan_licenses(none), fingerprints.fingerprint_edits(none),
                   language_model.score_texts(none, F.lit(True)), transcripts.parse_transcripts(none, id_col="doc_id")):
        assert result.count() == 0
    vectors = none.select(F.col("doc_id").alias("vec_id"), F.array(F.lit(1.0)).alias("embedding"))
    assert neighbours.nearest_neighbours(vectors, vectors).count() == 0


@pytest.mark.parametrize("size", [2, 6, 8, 12, 30])
def test_small_tables_give_all_neighbours(spark, size):
    rows = spark.createDataFrame([(i, random.normal(size=16).tolist()) for i in range(size)], "vec_id long, embedding array<double>")
    found = Counter(r.query_id for r in neighbours.nearest_neighbours(rows, rows).collect())
    assert found == {i: min(5, size - 1) for i in range(size)}


def test_pipeline_turns_odd_rows_into_tokens(spark, tmp_path, monkeypatch):
    """Good texts, copies of them under repeated and null ids, and bad texts; the rank file holds single bytes."""
    import corpus_pipeline

    good = [sentence(60) for _ in range(60)]
    rows = [(i, text, "a" if i % 3 else None) for i, text in enumerate(good)]
    rows += [(None, good[1], "a"), (2, good[3], "b"), (70, None, None), (71, "", "b")]
    rows += [(100 + i, sentence(60).replace(" ", "!! "), "a") for i in range(60)]
    folder = str(tmp_path)
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs.write.parquet(f"{folder}/documents.parquet")
    docs.filter("doc_id is not null").selectExpr("doc_id", "int(doc_id < 100) quality").write.parquet(f"{folder}/labels.parquet")
    (tmp_path / "byte_bpe_50k.tiktoken").write_text("".join(f"{base64.b64encode(bytes([i])).decode()} {i}\n" for i in range(256)))
    monkeypatch.setenv("TOKENIZER_DIR", folder)
    out = corpus_pipeline.run(spark, folder).collect()
    texts = {bytes(r.tokens).decode() for r in out}
    assert len(texts & set(good)) > 30 and not any("!!" in text for text in texts)
