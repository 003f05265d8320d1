"""Each text operator on small rows with known answers or against brute force; all texts are made up for the tests."""

import base64
import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from fxlake.llm import chat_windows, contamination, fingerprints, language, licences, near_duplicates
from fxlake.llm import page_text, repeated_lines, repeated_passages, tokens, words

SCHEMA = "doc_id long, text string, set_a string, position int"  # with clashing extra columns


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(["ka", "lo", "mi", "re", "tu", "né"]) + rng.choice("abcdefgh") + str(rng.randrange(90)) for _ in range(n))


ODD = [None, "", " ", "\n\n", "é", "x" * 70_000, "same text here", "same text here"]


def test_page_text_keeps_the_article_only(spark):
    html = ('<html><head><title>t</title><script>var a="</p>";</script></head><body><nav><a href="/">Home</a></nav>'
            '<div class="ad">Buy</div><article><h1>A &amp; B</h1><p>One<br>two <b>th</b>ree<p class="notice">Cookies'
            '<p>Four\n  five</p><section id="comments"><p>Nice!</p></section></article><footer>&copy;</footer></body>')
    rows = [(1, "http://a.b/x/1", html), (2, None, None), (3, "http://a.b/x/2", ""), (4, "http://c.d/1", "<p>Menu</p><p>News</p>"),
            (5, "http://c.d/2", "<p>Menu</p><p>More"), (6, "http://e.f/", "<p>Alone")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host", F.lit(1))
    got = {r.page_id: r.text for r in page_text.page_texts(pages).collect()}
    assert got == {1: "A & B One two three Four five", 2: "", 3: "", 4: "News", 5: "More", 6: "Alone"}
    assert page_text.page_texts(pages.limit(0)).isEmpty()


def test_copies_side_by_side_keep_their_text(spark):
    page = lambda text, seen: f"<p>Menu</p><p>{text}</p><p>Seen {seen}</p>"
    texts = [prose(1, 20), *[prose(2, 20)] * 11, prose(3, 20)]
    seen = [0, *(1 + i // 2 for i in range(11)), 9]  # exact copies and near ones
    rows = [(i, f"http://a.b/{i:02}", page(text, seen[i])) for i, text in enumerate(texts)]
    rows += [(20, "http://c.d/1773", page(texts[0], 1)), (21, "http://c.d/1773?utm_source=feed", page(texts[0], 1))]
    got = {r.page_id: r.text for r in page_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {**{i: f"{text} Seen {seen[i]}" for i, text in enumerate(texts)}, 20: f"Menu {texts[0]} Seen 1", 21: f"Menu {texts[0]} Seen 1"}


def test_pages_with_articles_are_compared_too(spark):
    story = [prose(i, 40) for i in range(4)]
    teaser = "<p>Popular now</p><p>Weather</p><article>Read our special</article><div><p>{}</p><p>Weather</p></div>"
    quote = "<p>Popular now</p><article><p>{}</p><p>Weather</p></article>"  # the article's line stays, though others have it
    rows = [(i, f"http://a.b/{i}", (quote if i == 2 else teaser).format(x)) for i, x in enumerate(story)]
    rows += [rows[0], (None, "http://a.b/9", teaser.format("Nameless " + prose(9, 40)))]
    got = sorted((-1 if r.page_id is None else r.page_id, r.text) for r in page_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect())
    assert got == [(-1, "Nameless " + prose(9, 40)), (0, story[0]), (0, story[0]), (1, story[1]), (2, story[2] + " Weather"), (3, story[3])]


@pytest.mark.parametrize("html", [
    '<form id="page"><nav>Menu</nav><article><p>Text</p><form>Search</form></article></form>',
    "<nav><ul><li>Menu</ul><article><p>Text</p></article>",
    "<aside><article>Teaser</article></aside><article>Text</article>",
    "<div class='layout has-sidebar'><article><p>Text</article><div class=sidebar>Links</div></div>",
    '<article class="post comments-open"><p>Text<div class="big share">Share</div></article>',
    '<div class="header"><p>Site</p><main class="comments"><p>Text</p></main></div>',
    '<div id=menu>Menu</div><div class="no-sidebar">Text</div>',
    '<article><p>Text</p><div class="comments"><article>Nice!</article></div></article>'])
def test_names_never_cost_the_article(html):
    assert page_text.page_lines(html)[0] == ["Text"]


def test_common_lines_is_a_longest_common_subsequence():
    rng = random.Random(1)
    for _ in range(200):
        a, b = ([rng.randrange(4) for _ in range(rng.randrange(9))] for _ in range(2))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        found, rest = page_text.common_lines(a, b), iter(b)
        assert len(found) == table[-1, -1] and all(a[i] in rest for i in found)


def test_language(spark):
    texts = [f"{'der die das und nicht' if i % 2 else 'the and that with from'} {i}" for i in range(40)]
    labelled = docs(spark, texts).withColumn("lang", F.when(F.col("doc_id") % 2 == 1, "de").otherwise("en"))
    filters = language.learn_languages(labelled)
    got = [r.lang_pred for r in language.identify_languages(docs(spark, ["und das", "with that", None, "12 !"]), filters).orderBy("doc_id").collect()]
    assert got == ["de", "en", "und", "und"]
    nothing = language.learn_languages(labelled.limit(0))
    assert {r.lang_pred for r in language.identify_languages(docs(spark, ODD), nothing).collect()} == {"und"}


def test_any_number_of_languages():
    texts = {f"l{i:03}": " ".join(chr(0x4E00 + 9 * i + k) * 2 for k in range(9)) for i in range(150)}  # own letters for each
    filters = language.LanguageFilters.of({name: np.unique(language.ngram_ids(text)) for name, text in texts.items()})
    assert [filters.languages[filters.shares(text).argmax()] for text in texts.values()] == list(texts)


def test_repeated_lines(spark):
    texts = ["Common line one\nshort\nown line of zero", "\tcommon LINE one \nshort\nCommon line one\nlast line here", None, "last line here"]
    got = [(r.kept_text, r.n_lines, r.n_dropped) for r in repeated_lines.drop_repeated_lines(docs(spark, texts)).orderBy("doc_id").collect()]
    assert got == [(texts[0], 3, 0), ("short\nlast line here", 4, 2), ("", 1, 0), ("", 1, 1)]
    assert repeated_lines.drop_repeated_lines(docs(spark, ODD)).count() == len(ODD)
    assert repeated_lines.drop_repeated_lines(docs(spark, [None]).limit(0)).isEmpty()


def test_chat_windows_give_everything_back(spark):
    said = "</s>[INST] <|end|>\n [\\INST] <\\|x|> ok"
    rows = [(1, 0, "system", "be brief")] + [(1, i, "assistant" if i % 2 == 0 else "user", f"{said} {i} " + "w " * 40) for i in range(1, 40)]
    rows += [(2, 0, None, None), (2, 0, None, None), (3, 5, "a|>\nb", "x" * 9000)]
    found = chat_windows.chat_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), 300, 100)
    own = found.filter("conv_id = 1").orderBy("window").collect()
    read = [turn for w in own for turn in chat_windows.read_turns(w.formatted)[w.n_repeated :]]
    assert read == [(r[2], r[3]) for r in rows[:40]]
    assert all(chat_windows.read_turns(w.formatted)[0] == ("system", "be brief") for w in own) and len(own) > 5
    targets = [chat_windows.unescaped(w.formatted[t.start : t.end]) for w in own for t in w.targets]
    assert targets == [text for role, text in read if role == "assistant"]
    digests = {r.conv_id: r for r in chat_windows.window_digests(found).collect()}
    assert digests[2].n_turns == 2 and digests[3].turns_sha256 == hashlib.sha256(("a|>\nb\n" + "x" * 9000 + "\n").encode()).hexdigest()


def test_near_duplicates_against_all_pairs(spark):
    base = [prose(i, 60) for i in range(6)]
    rng, texts = random.Random(3), list(ODD)
    for text in base * 6:
        own = text.split()
        for _ in range(rng.randrange(4)):
            own[rng.randrange(len(own))] = "changed"
        texts.append(" ".join(own))
    sets = [set(words.shingle_set(t, 4).tolist()) for t in texts]
    parent = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 80 * len(a | b):
                    parent[i] = parent[j] = min(parent[i], parent[j])
    got = near_duplicates.near_duplicates(docs(spark, texts), 4).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in got] == [(len(s), p) for s, p in zip(sets, parent)]


def test_sketches_merge_and_estimate():
    a, b = words.shingle_set(prose(1, 3000), 1), words.shingle_set(prose(1, 3000) + prose(2, 900), 1)
    both = near_duplicates.registers(np.union1d(a, b))
    assert (near_duplicates.merged(near_duplicates.registers(a), near_duplicates.registers(b)) == both).all()
    true = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
    found = near_duplicates.estimated_similarity(near_duplicates.registers(a), len(a), near_duplicates.registers(b)[None], np.array([len(b)]))
    assert abs(found[0] - true) < 0.15


def test_repeated_passages_against_all_windows(spark):
    shared = prose(9, 60)
    texts = [*ODD, shared, prose(1, 50) + shared + prose(2, 9), shared[:150] + prose(3, 90), prose(4, 20) + shared[20:260] + prose(5, 30),
             "ab" * 300, prose(6, 80)]
    data, width, starts = [(t or "").encode() for t in texts], repeated_passages.WIDTH, {}
    for i, x in enumerate(data):
        for at in range(len(x) - width + 1):
            starts.setdefault(x[at : at + width], []).append((i, at))
    kept = [bytearray(b"\1") * len(x) for x in data]
    for places in starts.values():
        for i, at in places if len(places) > 1 else ():
            kept[i][at : at + width] = bytes(width)
    got = repeated_passages.drop_repeated_passages(docs(spark, texts)).orderBy("doc_id").collect()
    assert [bytes(r.kept) for r in got] == [bytes(c for c, k in zip(x, keep) if k) for x, keep in zip(data, kept)]


def test_fingerprints(spark):
    text = "\n".join(prose(i, 12) for i in range(8))
    rows = [(text, text), (text, text.replace("\n", "\n!", 1)), (text, prose(99, 90)), (None, ""), ("", "a")]
    pairs = spark.createDataFrame(rows, "a string, b string").select(fingerprints.fingerprint(F.col("a")).alias("a"), fingerprints.fingerprint(F.col("b")).alias("b"))
    got = pairs.select(fingerprints.likeness(F.col("a"), F.col("b")).alias("near"), fingerprints.changed_paragraphs(F.col("a"), F.col("b")).alias("at")).collect()
    assert got[0].near == 1 and got[0].at == [] and 0.7 < got[1].near < 1 and [tuple(x) for x in got[1].at] == [(0, 1)]
    assert got[2].near < 0.1 and got[3].near == 1 and got[4].near == 0


def test_tokens_match_the_published_encoder(spark):
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    ranks = tokens.read_ranks(spark, f"file://{path}")
    with open(path, "rb") as file:
        assert ranks == {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    known = tiktoken.Encoding("own", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(5)
    texts = [*ODD, *("".join(rng.choice("ab '\n\tsé1²,日\x1c\xa0") for _ in range(80)) for _ in range(200)), prose(1, 300)]
    encoded = tokens.encode_texts(docs(spark, texts), ranks)
    rows = encoded.select("doc_id", "ids", tokens.decode_ids(spark, F.col("ids"), ranks).alias("back")).orderBy("doc_id").collect()
    assert [r.ids for r in rows] == [known.encode_ordinary(t or "") for t in texts]
    assert [bytes(r.back).decode() for r in rows] == [t or "" for t in texts]


@pytest.mark.parametrize("block_bytes", [8_000_000, 100])
def test_benchmark_hits(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(contamination, "BLOCK_BYTES", block_bytes)
    item = prose(1, 14)
    benchmark = spark.createDataFrame([(10, item), (9, "Two words"), (8, None), (None, "x y"), (7, item)], "item_id long, text string")
    texts = ["Some " + item.replace(" ", " - ").upper().replace("É", "é") + " end", " ".join(item.split()[:9]), "the TWO, words!", *ODD]
    rows = contamination.benchmark_hits(docs(spark, texts), benchmark).orderBy("doc_id").collect()
    assert [(len(r.hits), r.items) for r in rows[:3]] == [(14, ["10", "7"]), (0, []), (2, ["9"])]
    assert texts[2][rows[2].hits[0].start : rows[2].hits[1].end] == "TWO, words" and all(not r.hits for r in rows[3:])
    repeated = spark.createDataFrame([(2**60 + 1, "two words"), (2**60 + 1, "two words"), (2**60 + 1, "x"), (None, "two words"), (None, "y")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, len(r.hits)) for r in contamination.benchmark_hits(repeated, benchmark).collect())
    assert got == [(0, 0), (0, 2), (2**60 + 1, 0), (2**60 + 1, 2), (2**60 + 1, 2)]


def test_licences(spark):
    ordinary = [prose(i, 30) + " the work is under this and to the version of a use" for i in range(60)]
    texts = [*ordinary, "Intro\nReleased under the MIT License.\nEnd", *ODD]
    rows = licences.document_licences(spark, _written(spark, texts)).collect()
    assert [(r.doc_id, r.paragraph, r.family) for r in rows] == [(60, 1, "MIT")]


def test_licences_are_told_from_all_ordinary_paragraphs(spark, monkeypatch):
    tables, stored = {}, licences.stored
    monkeypatch.setattr(licences, "stored", lambda df, purpose: tables.setdefault(purpose, stored(df, purpose)))
    docs = spark.range(1500).selectExpr("id AS doc_id", "concat('the rate of day ', id, '\\nis not known') AS text")
    licences.fit_licence_model(docs)
    assert tables["ordinary-paragraphs"].agg(F.sum("n")).first()[0] == 3000


def test_reserved_rights_are_a_licence_statement(spark):
    texts = [prose(i, 30) + " all the rights of a reserved seat" * (i % 9 == 0) + "\nAll rights reserved." * (i % 3 == 0) for i in range(60)]
    rows = licences.document_licences(spark, _written(spark, texts)).collect()
    assert sorted((r.doc_id, r.paragraph, r.family) for r in rows) == [(i, 1, "proprietary") for i in range(0, 60, 3)]


def _written(spark, texts):
    import tempfile

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    docs(spark, texts).write.parquet(f"{folder}/documents.parquet")
    return folder


def test_pipeline_keeps_clean_documents(spark):
    import corpus_pipeline

    clean = [prose(i, 60) for i in range(12)]
    near = clean[3].replace(clean[3].split()[30], "other")
    item = prose(77, 20)
    texts = [*clean, clean[0], near, f"{prose(50, 9)} {item} {prose(51, 9)}", None, "1 2 3"]
    folder = _written(spark, texts)
    rows = (docs(spark, texts).select("doc_id", "text", F.lit("xx").alias("lang"), F.lit("s").alias("source"), F.length("text").cast("long").alias("n_chars")))
    nameless = rows.filter("doc_id = 0").withColumn("doc_id", F.lit(None).cast("long"))
    rows.unionByName(nameless).write.mode("overwrite").parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, folder).collect()) == list(range(12))
