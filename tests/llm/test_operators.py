"""Each training-data operator against a brute-force version, on small rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
import time

import numpy as np
import pytest
import sentencepiece
import tokenizers

from rowgate.llm import decontamination, jaccard_join, personal_data, repeated_text, sentencepiece_text, token_counts, token_files, toxicity, url_filter, vector_search
from rowgate.llm.tagger import SYMBOLS, Tagger, symbols
from rowgate.session import new_work_dir

FILES = os.environ["TOKENIZER_DIR"]
WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
rng = random.Random(3)
VOCABULARY = ["ton", "Ära", "le", "x1", "mond", "sea", "Wind", "é", "rot", "blau", "ja", "io"]


def sentence(n: int) -> str:
    return " ".join(rng.choice(VOCABULARY) + rng.choice(["", "", ",", ".", "\n"]) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Texts with odd ones among them: null, empty, only marks, copies, near copies, repeated ids, one long."""
    base = [sentence(rng.randrange(3, 120)) for _ in range(60)]
    near = [base[k] + " extra word" for k in range(0, 20, 2)]
    odd = [None, "", " ", "...", "a", "  two  spaces ", "▁ mark <s> \x00", "日本語 🎉", "word " * 3_000, base[3], base[3], base[5].upper()]
    texts = base + near + odd
    return [(k, t, "other") for k, t in enumerate(texts)] + [(4, base[9], "again"), (None, base[1], "no id")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, n_hit string").repartition(3)


def test_token_files_give_back_what_the_library_encodes(spark, docs, rows):
    path, folder = os.path.join(FILES, "word_bpe_49k.json"), new_work_dir(spark, "test")
    token_files.write(docs, folder, path, end_id=2)
    got = sorted(((r.doc_id, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist(), r.start) for r in token_files.read(spark, folder).collect()), key=lambda r: r[3])
    library = tokenizers.Tokenizer.from_file(path)
    assert sorted((str(r[0]), r[2]) for r in got) == sorted((str(d), [*library.encode(t or "", add_special_tokens=False).ids, 2]) for d, t, _ in rows)
    assert [r[3] for r in got] == [sum(r[1] for r in got[:k]) for k in range(len(got))]
    assert [r[0] for r in got[1:]] == sorted(r[0] for r in got[1:])


def test_numbers_of_all_widths_are_packed_and_unpacked():
    numbers = np.array([0, 255, 256, 65_535, 65_536, 1 << 24, (1 << 32) - 1], np.uint32)
    control, data = token_files.packed(numbers)
    assert len(control) == 2 and len(data) == 1 + 1 + 2 + 2 + 3 + 4 + 4
    assert (token_files.unpacked(np.frombuffer(control, np.uint8), np.frombuffer(data, np.uint8), np.array([7])) == numbers).all()


def test_documents_packed_together_equal_each_packed_alone():
    documents = [np.array(x, np.uint32) for x in ([2], [7, 300, 70_000, 1, 2], [], [1 << 24] * 4, [5, 256])]
    counts = np.array([len(x) for x in documents])
    control, data = token_files.packed(np.concatenate(documents), counts)
    alone = [token_files.packed(x) for x in documents]
    assert control.tobytes() == b"".join(c.tobytes() for c, _ in alone) and data.tobytes() == b"".join(d.tobytes() for _, d in alone)
    assert (token_files.unpacked(control, data, counts) == np.concatenate(documents)).all()


def test_plain_words_skip_the_steps_before_the_model():
    known = token_files._Stretches(os.path.join(FILES, "word_bpe_49k.json"))
    calls, encode = [], known._encoded
    known._encoded = lambda text: calls.append(text) or encode(text)
    words = ["meadow", "Meadow", "MEADOW.", "meadow***", "Äther", "äther?!", "don't", "a.b", "x1", "<|endoftext|>", "ŉ.", "İx!", "e\u0301.", ""]
    assert [np.frombuffer(known[w], "<u4").tolist() for w in words] == [encode(w) for w in words]
    assert "meadow" in known and not any("eadow" in c.lower() for c in calls) and "äther?!" not in calls


def test_common_and_accented_words_are_rarely_encoded_again(monkeypatch):
    monkeypatch.setattr(token_files, "MEMORY", 40)
    known = token_files._Stretches(os.path.join(FILES, "word_bpe_49k.json"))
    whole, calls, encode, modelled = [], [], known._encoded, known._modelled
    known._encoded = lambda text: whole.append(text) or encode(text)
    known._modelled = lambda text: calls.append(text) or modelled(text)
    words = [w for k in range(400) for w in ("Äther", "señor", "ab" + "éxyz"[k % 5:] + chr(97 + k % 26) * (k // 26 + 1))]
    assert [np.frombuffer(known[w], "<u4").tolist() for w in words] == [encode(w) for w in words]
    assert not whole and calls.count("Äther") == calls.count("señor") == 1
    assert len(known) + len(known.older) < 60


def test_pieces_and_counts_equal_the_library(docs, rows):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FILES, "piece_bpe_32k.model"))
    want = sorted((str(d), [1, *library.encode(t or ""), 2]) for d, t, _ in rows)
    encoded = sentencepiece_text.encode_texts(docs, decoded_as="again").withColumn("back", sentencepiece_text.decoded("piece_ids")).collect()
    assert sorted((str(r.doc_id), np.frombuffer(r.piece_ids, "<u4").tolist()) for r in encoded) == want
    assert all(r.back == r.again == library.decode(np.frombuffer(r.piece_ids, "<u4").tolist()) for r in encoded)
    counted = token_counts.count_tokens(docs, limit=50).collect()
    assert sorted((str(r.doc_id), r.n_tokens) for r in counted) == sorted((d, len(ids) - 2) for d, ids in want)
    assert all(r.over_limit == (r.n_tokens > 50) for r in counted)


def test_words_are_forgotten_and_merged_again(monkeypatch):
    monkeypatch.setattr(sentencepiece_text, "MEMORY", 40)
    known = sentencepiece_text.Model(os.path.join(FILES, "piece_bpe_32k.model")).known
    words = [rng.choice(VOCABULARY) + str(k % 30) for k in range(400)]
    assert [np.frombuffer(known[w], "<u4").tolist() for w in words] == [known.merge.encode(sentencepiece_text.SPACE + w) for w in words]
    assert len(known) + len(known.older) < 60


def test_pieces_cover_the_original_bytes(rows):
    model = sentencepiece_text.model(os.path.join(FILES, "piece_bpe_32k.model"))
    for _, text, _ in rows:
        ids, start, end = model.encode(text or "")
        if len(ids):
            assert start[0] == 0 and end[-1] == len(text.encode()) and (start[1:] == end[:-1]).all()


@pytest.mark.parametrize("rule", ["nfkc", "nmt_nfkc_cf"])
def test_normalising_equals_the_library(rule):
    library = sentencepiece.SentencePieceNormalizer(rule_name=rule)
    own = sentencepiece_text.Normaliser(library.serialized_normalizer_spec())
    for text in ["", " ", "Ａ  b① ﬁ ", "ガギ　x", "é É", "İ ß\t½", " lead", "trail  "]:
        assert own(text)[0].decode() == library.normalize(text)


def test_url_rules(spark):
    rules = [("com", "/", "allow"), ("a.com", "/x/", "block"), ("b.a.com", "/x/", "allow"), ("net", "/es/", "block")]
    want = {"http://A.com/x/1?q": ("a.com", "/x/1", "a.com/x/", "block"), "http://b.a.com/x/": ("b.a.com", "/x/", "b.a.com/x/", "allow"), "http://xa.com/x/": ("xa.com", "/x/", "com/", "allow"),
            "http://n.net/es/#t": ("n.net", "/es/", "net/es/", "block"), "http://n.net/es": ("n.net", "/es", None, "allow"), "http://a.com": ("a.com", "", None, "allow"), "a.com/x/": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame([(u, "kept") for u in [*want, "http://A.com/x/1?q"]], "url string, row string")
    got = url_filter.judge(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(got) == len(want) + 1 and all(want[r.url] == (r.host, r.path, r.rule, r.verdict) and r.row == "kept" for r in got)


def test_tagger_gradient():
    tagger = Tagger.new(3, 4)
    tagger.weights = {k: w.astype(np.float64) * 3 for k, w in tagger.weights.items()}
    draw = np.random.default_rng(0)
    x, tags = draw.integers(0, SYMBOLS, (3, 7)), draw.integers(0, 3, (3, 7))
    grads = tagger.gradient(x, tags)[1]
    for name, w in tagger.weights.items():
        at = np.unravel_index(np.abs(grads[name]).argmax(), w.shape)
        w[at] += 1e-3
        up = tagger.gradient(x, tags)[0]
        w[at] -= 2e-3
        assert (up - tagger.gradient(x, tags)[0]) / 2e-3 == pytest.approx(grads[name][at], rel=5e-3)
        w[at] += 1e-3


def test_personal_data_is_found_and_masked(spark):
    text = "Mail me.x@site.example.org or +1 (555) 010-9999; host 10.0.0.300, 10.0.0.3; card 4111 1111 1111 1111."  # all made up
    assert [(k, text[a:b]) for k, a, b in personal_data.pattern_spans(text)] == [
        ("email", "me.x@site.example.org"), ("phone", "+1 (555) 010-9999"), ("ip", "10.0.0.3"), ("card", "4111 1111 1111 1111")]
    df = spark.createDataFrame([(text, "a"), (None, "b"), ("", "c"), ("clean", "d")], "text string, spans string")
    got = {r.spans: r.text for r in personal_data.mask(df, None).collect()}
    assert got == {"a": "Mail <email> or <phone>; host 10.0.0.300, <ip>; card <card>.", "b": None, "c": "", "d": "clean"}


def test_tagger_reads_long_addresses_whole():
    class Words:
        """Tags every word as an e-mail address."""

        def decode(self, parts):
            return [np.where(x == symbols(" "), 0, np.where(np.append(symbols(" "), x[:-1]) == symbols(" "), 1, 2)) for x in parts]

    address = "first.second.third.fourth.fifth@ünter-den-langen-namen.der-langen-namen.example"  # made up for the test
    for text in (address, f"write to {address} or not", f"{'word ' * 20}{address} {'word ' * 20}"):
        assert [text[a:b] for _, a, b in personal_data.tagged_spans([text], Words())[0]] == [address]
    assert personal_data.stretches("no sign") == [] and personal_data.stretches("a1 " + " " * 60 + "b@c") == [(0, 26), (39, 66)]


def test_tagger_learns_labelled_spans(spark):
    made = [f"{sentence(4)} call 0{rng.randrange(10**9):09d} {sentence(4)}" for _ in range(400)]  # invented numbers no pattern knows
    rows = [(t, [("phone", m.start(), m.end())]) for t in made for m in [re.search("0[0-9]{9}", t)]]
    tagger = personal_data.train(spark.createDataFrame(rows[:300], "text string, spans array<struct<kind:string,start:int,end:int>>"))
    found = personal_data.tagged_spans([t for t, _ in rows[300:]], tagger)
    assert np.mean([f == s for f, (_, s) in zip(found, rows[300:], strict=True)]) > 0.9


def test_near_copies_equal_brute_force(docs, rows):
    sets = []
    for d, t, _ in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append((d, {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()))
    root = {d: d for d, _ in sets if d is not None}
    linked = set()
    for d, a in sets:
        for e, b in sets:
            if None not in (d, e) and d < e and a and b and len(a & b) >= 0.8 * len(a | b):
                linked |= {d, e}
                old, new = max(root[d], root[e]), min(root[d], root[e])
                root = {k: new if r == old else r for k, r in root.items()}
    got = {r.doc_id: r for r in jaccard_join.near_copies(docs).collect()}
    assert {d: r.class_id for d, r in got.items()} == root | {None: None}
    assert {d for d, r in got.items() if r.n_links and d != 4} == linked - {4}
    assert sorted(r.doc_id for r in jaccard_join.one_of_each(docs).collect() if r.doc_id is not None) == sorted(set(root.values()))


@pytest.mark.parametrize("block", [1 << 20, 300])
def test_passages_of_items(spark, docs, rows, block):
    lower = lambda t: WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    long = [t for _, t, _ in rows if t and len(t.split()) > 40]
    items = [("1", " ".join(long[0].split()[5:25])), ("2", long[1]), ("3", "two spaces"), ("4", None), ("5", "..."), ("2", long[1])]
    known = {}
    for item, text in items:
        w = lower(text)
        for k in range(max(len(w) - 9, 1) if w else 0):
            known.setdefault(tuple(w[k:k + 10]), set()).add(item)
    want = []
    for d, t, _ in rows:
        w = lower(t)
        hits = [(k, n, known[tuple(w[k:k + n])]) for n in {len(x) for x in known} for k in range(len(w) - n + 1) if tuple(w[k:k + n]) in known]
        want.append((str(d), len(w), len({j for k, n, _ in hits for j in range(k, k + n)}), sorted(set().union(*[x for _, _, x in hits]))))
    items = spark.createDataFrame(items, "item_id string, text string")
    got = decontamination.find_passages(docs, items, block_bytes=block).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_hit, r.hit_items) for r in got) == sorted(want)
    cut = decontamination.find_passages(decontamination.remove_passages(docs, items), items)
    assert cut.where("n_hit > 0").count() == 0 and cut.count() == len(rows)


def test_toxicity_on_held_out_texts(spark):
    made = [(k, sentence(30) + (" zorgle" + rng.choice(["n", "s", "t"]) + " " + sentence(5)) * (k % 6 == 0)) for k in range(900)]  # an invented slur marks toxic rows
    df = spark.createDataFrame(made, "id long, text string")
    model = toxicity.train(df.where("id < 600"), df.where("id < 600 AND id % 12 = 0").select("id"), prior=1 / 6)
    got = toxicity.scores(df.where("id >= 600").union(spark.createDataFrame([(1, None), (2, "")], df.schema)), model).collect()
    assert all(0 <= r.toxicity <= 1 and (r.toxicity >= 0.5) == (r.id % 6 == 0) for r in got)
    none = toxicity.train(df, df.where("id < 0").select("id"), prior=0.2)
    assert toxicity.scores(df.limit(1), none).first().toxicity == pytest.approx(0.2)


def test_nearest_vectors(spark):
    draw = np.random.default_rng(1)
    x = draw.normal(size=(600, 8)) + 3 * draw.integers(0, 4, (600, 1))
    rows = [(k, v.tolist()) for k, v in enumerate(x)] + [(700, x[3].tolist()), (701, None), (702, [0.0] * 8), (703, [None] * 8), (704, [float("nan")] * 8), (705, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = vector_search.nearest(df, df.where("vec_id % 20 = 0"), k=5).collect()
    ids, x = np.append(np.arange(600), 700), np.vstack([x, x[3]])
    hits = []
    for q in {r.query_id for r in got}:
        score = (x * x[ids == q][0]).sum(1)
        score[ids == q] = -np.inf
        found = sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in found] == [1, 2, 3, 4, 5] and all(r.score == score[ids == r.vec_id][0] for r in found)
        hits.append(len({r.vec_id for r in found} & set(ids[np.lexsort((ids, -score))[:5]])) / 5)
    assert len(hits) == 31 and np.mean(hits) > 0.9
    assert vector_search.nearest(df.limit(0), df).count() == 0


def test_nearest_vectors_without_clusters(spark):
    x = np.random.default_rng(1).normal(size=(1_000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    df = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in vector_search.nearest(df, df.where("vec_id % 20 = 0")).collect()}
    score = x[::20] @ x.T
    score[np.arange(50), np.arange(0, 1_000, 20)] = -np.inf
    assert np.mean([(20 * q, v) in found for q, best in enumerate(np.argsort(-score, axis=1)[:, :20]) for v in best.tolist()]) > 0.95


def test_centroids_are_found_along_the_graph():
    draw = np.random.default_rng(3)
    middles = draw.normal(size=(60, 16))
    x = middles[draw.integers(0, 60, 6_000)] + 0.1 * draw.normal(size=(6_000, 16))
    length = np.linalg.norm(x, axis=1).max()
    index = vector_search.fit(x, length, 300)
    asked = vector_search.lifted(x[:500], length)
    far = np.linalg.norm(asked[:, None] - index.centres, axis=2)
    row, at, found, place = index.near(asked, 6)
    assert len(index.entries) < 30 and np.mean(at[place == 0] == far.argmin(1)) > 0.95
    assert np.abs(found - far[row, at]).max() < 1e-6
    row, at, _, _ = index.near(vector_search.lifted(x[:500], length, True), 6, index.reach)
    assert len(row) < 0.4 * 500 * len(index.centres)  # clustered vectors need few of the lists


def test_nearest_vectors_beyond_small_clusters(spark):
    draw = np.random.default_rng(2)
    x = np.vstack([draw.normal(size=(400, 8)), 50 + draw.normal(size=(10, 8)), np.full((1, 8), -90.0)])
    rows = [(k, v.tolist()) for k, v in enumerate(x)] + [(405, (x[405] + k / 100).tolist()) for k in range(30)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = vector_search.nearest(df, df.where("vec_id in (400, 410)"), lists=12).collect()
    for q in (400, 410):
        found = {r.vec_id for r in got if r.query_id == q}
        assert len(found) == 20 and q not in found
    assert {r.vec_id for r in got if r.query_id == 400} > set(range(401, 410))
    few = df.where("vec_id >= 400")
    assert vector_search.nearest(few, few.where("vec_id = 410"), lists=3).count() == 10


def test_repeated_text_equals_brute_force(docs, rows):
    texts = sorted(((d, (t or "").encode()) for d, t, _ in rows if d is not None), key=lambda r: r[0])
    first: dict[bytes, int] = {}
    for d, b in texts:
        for k in range(len(b) - 49):
            first.setdefault(b[k:k + 50], d)
    want = []
    for d, b in texts:
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - 49):
            gone[k:k + 50] |= first[b[k:k + 50]] < d
        want.append((d, len(b), bytes(np.frombuffer(b, np.uint8)[~gone])))
    got = [(r.doc_id, r.n_bytes, bytes(r.kept)) for r in repeated_text.without_repeats(docs).collect() if r.doc_id is not None]
    assert sorted(got) == sorted(want)


def test_empty_tables(docs):
    none = docs.limit(0)
    assert jaccard_join.near_copies(none).count() == repeated_text.without_repeats(none).count() == token_counts.count_tokens(none).count() == 0
    assert personal_data.train(none.selectExpr("text", "cast(null as array<struct<kind:string,start:int,end:int>>) spans")) is None


def test_first_pass_of_repeated_text_leaves_nothing_shuffled_on_disk(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_hit string")

    def shuffled() -> dict[str, int]:
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        found = [files.apply(k) for k in range(files.size())]
        return {f.getName(): f.length() for f in found if f.getName().startswith("shuffle_") and f.getName().endswith(".data")}

    before = shuffled()
    found = repeated_text.repeated(docs)  # the first pass runs here, the second with the result
    for _ in range(50):  # Spark deletes in the background
        left = sum(size for name, size in shuffled().items() if name not in before)
        if left < 2_000:
            break
        time.sleep(0.1)
    assert left < 2_000
    assert spark.conf.get(repeated_text.FREE_SHUFFLES) == "false"
    assert found.count() == len(rows)


def test_repeated_text_sends_few_rows_back_to_many_texts(spark, monkeypatch):
    line = lambda k: f"line {k} of a text made up for this test, number {k * 7919} " * 2
    rows = [(d, " ".join(line(k) for k in range(d % 10, d % 10 + 20)) + f" {d}") for d in range(400)]
    paths = []
    monkeypatch.setattr(repeated_text, "PART_BYTES", sum(len(t) for _, t in rows) // 10)
    monkeypatch.setattr(repeated_text, "new_work_dir", lambda *a: paths.append(new_work_dir(*a)) or paths[-1])
    found = repeated_text.without_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert sum(len(r.kept) for r in found if r.doc_id > 9) < 400 * 20
    # Ten parts of the index know something of each text, but don't send a row to each.
    assert spark.read.parquet(*paths).count() < 2 * len(rows)
