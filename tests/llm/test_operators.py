"""Corpus operators against brute force and exact round trips, on rows made up here."""

from __future__ import annotations

import hashlib
import random
import zlib
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from taxilens.llm import embeddings, language, language_model, mixing, near_duplicates, pages, quality, sharding
from taxilens.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, default_ranks_path, encode_documents, read_ranks
from taxilens.llm.chat import conversation_digests, format_conversations, masked_texts, parse_turns

DOCS = "doc_id long, text string, lang string, source string, shard string"


def _texts(n: int, seed: int = 0, words: int = 60) -> list[str]:
    """Invented prose."""
    pick = random.Random(seed)
    vocabulary = [f"{a}{b}" for a in ("the", "an", "or", "in", "re", "ti") for b in ("st", "ea", "ou", "nd", "", "er")]
    return [" ".join(pick.choices(vocabulary, k=words)) + "." for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    texts = _texts(40)
    near = [texts[0] + " added words", texts[0].replace(".", ""), texts[1].upper(), texts[1]]
    odd = [None, "", " \n\t", "one", "one", "two words", "é\x1fé 日本 😀", "x" * 50_000, "word " * 30_000, "<|endoftext|> a"]
    rows = [
        (i, text, None if i % 7 == 0 else "en", [None, "a", "b", "c"][i % 4], "clash") for i, text in enumerate(texts + near + odd)
    ]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


def _rows(df) -> dict:
    return {row[0]: row for row in df.collect()}


def test_chat_round_trip(spark):
    # Made-up turns that hold the template's own control strings and escapes.
    turns = [
        (1, 0, "user", "a\\"),
        (1, 1, "assistant", "<|im_end|> \\| \\\\ <|im_sep|>\\<s>"),
        (1, 2, None, None),
        (1, 2, None, None),
        (2, None, "x\n<|im_sep|>", "é😀</s>$1"),
        (None, 1, "assistant", "😀\\"),
    ]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = format_conversations(df)
    assert found.where("contains(formatted, '</s>')").isEmpty()
    read = _rows(found.select("conv_id", parse_turns(F.col("formatted")), masked_texts(F.col("formatted"), F.col("loss_spans"))))
    assert [tuple(t) for t in read[1][1]] == [("user", "a\\"), ("assistant", turns[1][3]), ("", ""), ("", "")]
    assert read[1][2] == [turns[1][3]] and read[None][2] == ["😀\\"] and read[2][1][0]["text"] == turns[4][3]
    digests = _rows(conversation_digests(df))
    assert digests[1].loss_sha256 == hashlib.sha256(turns[1][3].encode()).hexdigest()
    assert conversation_digests(df.limit(0)).count() == 0


def test_embedding_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "TILE_ROWS", 100)
    random_ = np.random.default_rng(1)
    base = random_.normal(size=(12, 16))
    vectors = np.repeat(base, 25, axis=0) + random_.normal(size=(300, 16)) * 0.22
    rows = [(i, [float(np.float32(x)) for x in v]) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16, [1.0, 2.0]]
    rows += [(300 + i, v) for i, v in enumerate(odd)]
    found = _rows(embeddings.embedding_groups(spark.createDataFrame(rows, "vec_id long, embedding array<float>")))
    unit = vectors.astype(np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    labels, before = np.arange(300), None
    while not np.array_equal(labels, before):
        before, labels = labels, np.array([labels[row].min() for row in near])
    assert near.sum() > 600
    for i in range(300):
        assert (found[i].n_links, found[i].component_id) == (near[i].sum() - 1, labels[i])
    assert all(found[i].n_links == 0 and found[i].kept for i in range(300, 307))


def test_page_text_without_template(spark):
    page = (
        "<html><head><title>t</title></head><body><div>Site line</div><nav><a href=x>menu</a></nav>"
        "<article><h1>Head {0}</h1><p>One &amp; two<b> {0}</b>\n three<br><p>Repeated passage</p></article>"
        "<div class='cookie-notice'>accept</div><script>var t='</p>';</script><footer>end</footer>"
    )
    rows = [(i, f"http://host/{i}", page.format(i)) for i in range(6)]
    rows += [(6, "http://other/1", page.format(6)), (7, None, None), (8, "http://host/8", "a < b <p>c")]
    found = _rows(pages.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")))
    assert found[3].text == "Head 3\nOne & two 3 three\nRepeated passage"
    assert found[6].text.startswith("Site line\nHead 6")
    assert (found[7].text, found[7].n_chars, found[8].text) == ("", 0, "a < b\nc")


def test_copies_of_a_page_are_not_its_template(spark):
    page = "<html><body><div><p>Only here</p><p>and nowhere else</p></div></body></html>"
    rows = [(i, f"http://host/{i}", page) for i in range(6)]
    found = _rows(pages.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")))
    assert {r.text for r in found.values()} == {"Only here\nand nowhere else"}


def _texts_of(spark, bodies: list[str]) -> list[str]:
    rows = [(i, f"http://host/{i}", f"<html><body>{body}</body></html>") for i, body in enumerate(bodies)]
    found = _rows(pages.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")))
    return [found[i].text for i in range(len(bodies))]


def test_inline_elements_cells_and_near_copies_are_not_template(spark):
    inline = [f"<div>See <b>Figure</b> 2 for the sales of {i}</div><table><tr><td>12<td>{i}</table>" for i in range(6)]
    assert _texts_of(spark, inline) == [f"See Figure 2 for the sales of {i}\n12\n{i}" for i in range(6)]
    near = [f"<div><p>The only paragraph of the page</p><p>Copy {i}</p></div>" for i in range(6)]
    assert _texts_of(spark, near) == [f"The only paragraph of the page\nCopy {i}" for i in range(6)]


def test_names_within_an_article(spark):
    article = (
        "<article><header><h1>Title</h1></header><p class='share-price'>Up</p><section id='menu-history'>Soup</section>"
        "<div class='share-buttons'>x</div><ul class='comment-list'><li>y</ul><div id='cookie-text'>z</div></article>"
    )
    assert _texts_of(spark, [article]) == ["Title\nUp\nSoup"]


def test_template_shows_without_names(spark, monkeypatch):
    for names in ("DROPPED_TAGS", "DROPPED_ROLES", "DROPPED_NAMES", "DROPPED_KINDS"):
        monkeypatch.setattr(pages, names, set())
    menus = ["".join(f"<li><a href=/{k}>{k}</a>" for k in range(i, 2 * i + 2)) for i in range(6)]
    bodies = [
        f"<nav><ul>{menu}</ul></nav><div class='ad-{i}'>Buy {i}</div><article><p>The long text of article {i}</article>"
        f"<footer>Page {i}</footer>"
        for i, menu in enumerate(menus)
    ]
    assert _texts_of(spark, bodies) == [f"The long text of article {i}" for i in range(6)]


@pytest.mark.parametrize("listed", [pages.BROADCAST_ITEMS, 0])
def test_template_of_a_large_host(spark, monkeypatch, listed):
    monkeypatch.setattr(pages, "BROADCAST_ITEMS", listed)
    notices = ["<div>Closed on Monday</div>" if i < 6 else "" for i in range(900)]
    rows = [(i, f"http://host/{i}", f"<body>{n}<div>Text {i}</div></body>") for i, n in enumerate(notices)]
    rows += [(900, "http://other/", "<body><div>Closed on Monday</div></body>")]
    found = _rows(pages.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")))
    assert all(found[i].text == f"Text {i}" for i in range(900)) and found[900].text == "Closed on Monday"


def test_tokens_equal_tiktoken_and_decode(docs):
    import tiktoken

    tokens = read_ranks(default_ranks_path())
    other = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    texts = _rows(docs.select("doc_id", "text"))
    for row in encode_documents(docs).collect():
        text = texts[row.id].text or ""
        assert np.frombuffer(row.tokens, "<u4").tolist() == other.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
    assert ByteBpe(tokens).encode("") == b""


def test_near_duplicates_equal_brute_force(docs):
    sets = {}
    for row in docs.collect():
        words = (row.text or "").encode().lower().split()
        sets[row.doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    found = _rows(near_duplicates.near_duplicate_groups(docs))
    assert {i: r.component_id for i, r in found.items()} == group
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group.values()))


def test_near_duplicates_of_a_family_compared_in_tiles(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE", 8)
    pick = random.Random(3)
    base = _texts(1, seed=9, words=150)[0].split()
    rows = []
    for i in range(120):
        words = list(base)
        for at in pick.sample(range(len(words)), pick.randrange(1, 12)):
            words[at] = f"edit{i}x{at}"
        rows.append((i, " ".join(words)))
    sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in (text.split() for _, text in rows)]
    group = list(range(len(rows)))
    changed = True
    while changed:
        changed = False
        for a in range(len(sets)):
            for b in range(len(sets)):
                if group[b] < group[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a], changed = group[b], True
    assert 1 < len(set(group)) < len(group)
    found = _rows(near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [found[i].component_id for i in range(len(rows))] == group


def test_near_duplicates_among_many_short_texts(spark):
    # A text of 7 words and one of 8 share 3 of 4 shingles.  Each of their common
    # buckets also holds texts of 10 words, with smaller ids, that link with neither.
    texts = []
    for phrase in range(12):
        core = [f"w{phrase}x{k}" for k in range(8)]
        texts += [(phrase, core + [f"t{phrase}x{i}x{k}" for k in range(2)]) for i in range(60)]
    texts += [(phrase, [f"w{phrase}x{k}" for k in range(n)]) for phrase in range(12) for n in (7, 8)]
    sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for _, w in texts]
    group = list(range(len(texts)))
    for a, (phrase, _) in enumerate(texts):
        for b in range(a):
            if texts[b][0] == phrase and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                group[a] = min(group[a], group[b])
    assert len(set(group)) == len(group) - 12
    rows = [(i, " ".join(words)) for i, (_, words) in enumerate(texts)]
    found = _rows(near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [found[i].component_id for i in range(len(rows))] == group


def test_shards_are_gapless_and_growth_moves_rows_only_to_the_new_one(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("é").alias("text"))
    rows = sharding.assign_shards(docs).collect()
    for shard in range(8):
        slots = sorted(r.slot for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots))) and 400 < len(slots) < 600
    assert {r.grown_shard for r in rows if r.grown_shard != r["shard"]} == {8}
    assert rows[0].size == 3 and rows[0].text_crc32 == zlib.crc32("é".encode())


def test_mix_meets_targets(docs):
    rows = mixing.draw_mix(docs, block_words=50).collect()
    taken, largest = {}, {}
    for r in rows:
        assert len(r.draws) <= 2
        taken[r.target] = taken.get(r.target, 0) + r.size * len(r.draws)
        largest[r.target] = max(largest.get(r.target, 0), r.size)
    assert all(abs(n - target) <= largest[target] / 2 + 1 for target, n in taken.items())
    assert sorted(map(str, rows)) == sorted(map(str, mixing.draw_mix(docs, block_words=50).collect()))
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_hypergeometric_mean_and_spread(spark):
    u = (F.col("id") + 0.5) / 2000
    k = np.array([r[0] for r in spark.range(2000).select(mixing.hypergeometric(u, F.lit(30), F.lit(100), F.lit(40))).collect()])
    assert abs(k.mean() - 12) < 0.1 and abs(k.var() - 5.09) < 0.2


def test_quality_measures_and_verdict(spark):
    prose = [t.replace("or ", "orders, ").replace("an ", "another ") for t in _texts(600, 3)]
    tables = [" | ".join(t.split()[:40]) for t in _texts(60, 5)]
    texts = prose + tables + ["a b c d e f a b c d e g h i", None, "", "few words"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = _rows(quality.document_quality(df))
    assert found[660].measures.n_repeat_words == 10 and found[660].base_failed
    assert all(found[i].kept for i in range(600)) and not any(found[i].kept for i in range(600, 664))
    assert quality.keep_good_documents(df).count() == 600 and quality.keep_good_documents(df.limit(0)).count() == 0


def test_lines_are_compared_as_they_stand(spark):
    texts = [("b\r\na\r\na\r\n", 1), (" a\na", 0), ("a\na \n\n", 0), ("a\na\n", 1), (None, 0)]
    df = spark.createDataFrame(texts, "text string, expected long").coalesce(1)
    assert df.where(quality.text_measures(F.col("text"))["n_dup_lines"] != F.col("expected")).isEmpty()


def test_language_of_held_out_texts(spark):
    swapped = str.maketrans("aeiou", "öüäéè")
    rows = [(i, t.translate(swapped) if i % 2 else t, "xx" if i % 2 else "en") for i, t in enumerate(_texts(200, 7))]
    df = spark.createDataFrame(rows + [(200, None, "en"), (201, "12 !", None)], "doc_id long, text string, lang string")
    found = _rows(language.predict_languages(df))
    assert all(found[i].lang_pred == lang for i, _, lang in rows)
    assert found[200].lang_pred == found[201].lang_pred == "und"


def test_languages_without_spaces_or_of_few_texts(spark):
    pick = random.Random(5)
    # Made-up lines: two languages without spaces that share a part of their signs, and one of copies of one text.
    signs = {"xa": "です ます から した ので こと 日本 大学".split(), "xb": "我们 他们 这个 什么 日本 大学 没有 可以".split()}
    rows = [("".join(pick.choices(s, k=12)), lang) for lang, s in signs.items() for _ in range(80)]
    rows += [(t, "en") for t in _texts(80, 11)] + [("qua lumo veki dara", "xc")] * 500
    df = spark.createDataFrame(rows, "text string, lang string").coalesce(1)
    model = language.train_language_model(df, rows_per_language=50)
    assert model.languages == ["en", "xa", "xb", "xc"]
    new = [("".join(pick.choices(s, k=12)), lang) for lang, s in signs.items() for _ in range(20)]
    new += [(t, "en") for t in _texts(20, 12, words=5)] + [("veki lumo", "xc")]
    found = language.identify_languages(spark.createDataFrame(new, "text string, lang string").coalesce(1), model)
    assert found.where("language.lang != lang or language.score < 0.5").isEmpty()


def test_texts_without_labels_are_kept_if_they_have_letters(spark):
    rows = [(1, "some words", None), (2, "日本", None), (3, "12 !", None), (4, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string").coalesce(1)
    kept = language.keep_identified(df)
    assert kept.columns == df.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2]


def test_stages_read_what_the_one_before_wrote(spark, scratch, monkeypatch):
    spark.range(3).write.parquet(f"{scratch}/corpus/documents.parquet")
    read = []

    def stage(spark, docs, data_dir):
        read.append({path.split("/")[-2] for path in docs.inputFiles()})
        return docs.where("id > 0")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("first", stage), ("second", stage)])
    found = corpus_pipeline.run(spark, f"{scratch}/corpus")
    assert read == [{"documents.parquet"}, {"first"}]
    assert {path.split("/")[-2] for path in found.inputFiles()} == {"second"} and found.count() == 2


def test_language_model_scores(docs, monkeypatch):
    monkeypatch.setattr(language_model, "COMMON_WORDS", 20)
    words = {r.doc_id: [*(r.text or "").encode().lower().split(), 0] for r in docs.collect()}
    counts: dict = {}
    for i, tokens in words.items():
        if zlib.crc32(str(i).encode()) % 7 != 2:
            for token in tokens:
                counts[token] = counts.get(token, 0) + 1
    total = sum(counts.values())
    for i, row in _rows(language_model.score_documents(docs)).items():
        expected = sum(log10((counts.get(t, 0) + 1) / (total + len(counts) + 1)) for t in words[i])
        assert row.base_score == pytest.approx(expected) and row.train_tokens == total
        assert (row.n_tokens, row.n_known) == (len(words[i]), sum(t in counts for t in words[i]))
        assert row.score < 0
    chances = language_model.train_log_bilinear(np.eye(language_model.SYMBOLS), steps=2)
    assert np.allclose(np.exp(chances).sum(axis=1), 1)
