"""Corpus operators on small made-up tables, against brute force, round trips and known answers."""

import hashlib
import os
import random
import time
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidecast.llm import archives, languages, lattice_lm, line_dedup, mixing, pages, pieces, quality, search
from tidecast.llm.corpus import BATCH_BYTES, stored
from tidecast.session import new_run_dir

SCHEMA = "doc_id long, text string, source string, lang string, row int, id long, key string, bucket int"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: near copies, exact copies, NULLs, an empty and a very long text, a repeated row."""
    rng = random.Random(4)
    words = ["ab", "cd", "efg", "hi", "jklm", "nop", "qr", "stu", "vwx", "yz"]

    def text(n):
        return " ".join(rng.choice(words) + rng.choice(words) for _ in range(n))

    base, line = text(120), text(12)
    rows = [(1, base), (2, base), (3, base + " tail"), (4, text(90)), (5, None), (6, ""), (7, " \n "), (8, "One two"),
            (9, "one TWO"), (10, text(30_000)), (11, line + "\n" + text(40)), (12, text(40) + "\n" + line), (13, "x")]
    rows += [(k, " ".join(w if rng.random() > 0.012 else "zz" for w in base.split())) for k in range(20, 70)]
    rows += [(4, rows[3][1])]
    return spark.createDataFrame([(i, t, "big" if i % 3 else None, "en", 0, 1, "k", 2) for i, t in rows], SCHEMA)


def _groups(rows, size, percent):
    sets = []
    for doc, text in rows:
        words = (text or "").lower().split()
        sets.append((doc, {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()))
    parent = {doc: doc for doc, _ in sets}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, (a, x) in enumerate(sets):
        for b, y in sets[:i]:
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                low, high = sorted((top(a), top(b)))
                parent[high] = low
    return {doc: (len(x), top(doc)) for doc, x in sets}


def test_one_of_fully_repeated_rows_stays(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (2, "g h i j k l"), (3, "g h i j k l"), (4, None)]
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 4]


def test_search_matches_full_sort(spark):
    rng = np.random.default_rng(2)
    rows = [(k, rng.integers(-3, 4, 6).tolist()) for k in range(60)] + [(60, None), (61, [1, 2]), (None, [1] * 6)]
    rows.append(rows[5])
    vectors = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, v array<long>, score int")
    found = search.top_k(vectors, vectors.where("vec_id % 10 = 0"), "vec_id", "v", 5).collect()
    held = {k: np.array(v + [0] * (6 - len(v))) for k, v in rows if v and k is not None}
    expected = [(q, r, c, s) for q in held if q % 10 == 0 for r, (s, c) in enumerate(
        [(-x, c) for x, c in sorted((-int(held[q] @ held[c]), c) for c in held if c != q)[:5]], 1)]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_pieces_equal_the_library(docs):
    import sentencepiece

    path = pieces.model_path()
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = pieces.encode_pieces(docs, pieces.read_model(path)).collect()
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert all(r["round_trip"] for r in rows)
    assert all((r["pieces"] is None) if texts[r["doc_id"]] is None else r["pieces"] == library.encode(texts[r["doc_id"]])
               for r in rows)
    machine, rng = pieces.Transducer.compile(pieces.read_model(path)), random.Random(1)
    for _ in range(2000):
        text = "".join(rng.choice("abcdeth  onig\n.,éß漢😀▁") for _ in range(rng.randint(0, 40)))
        assert machine.encode(text).tolist() == library.encode(text)


def test_lattice_sums_all_segmentations():
    surfaces = [b" ", b"a", b"b", b" a", b"ab", b" ab"]
    weights = np.log([0.1, 0.2, 0.1, 0.3, 0.1, 0.2])
    found = np.exp(lattice_lm.Lattice(surfaces).log_probabilities([b"ab", b"a"], weights))
    np.testing.assert_allclose(found, [0.1 * 0.2 * 0.1 + 0.3 * 0.1 + 0.1 * 0.1 + 0.2, 0.1 * 0.2 + 0.3])
    counts = lattice_lm.Lattice(surfaces).expected_counts([b"a"], np.array([1.0]), weights)
    np.testing.assert_allclose(counts, [0.02 / 0.32, 0.02 / 0.32, 0, 0.3 / 0.32, 0, 0])


def test_document_scores(docs):
    model = pieces.read_model(pieces.model_path())
    rows = {r["doc_id"]: r for r in lattice_lm.score_documents(docs, F.col("doc_id") % 2 == 0, model).collect()}
    assert rows[5]["n_tokens"] == rows[6]["n_tokens"] == 1 and rows[10]["n_tokens"] == 30_001
    assert rows[8]["n_known"] == 3 and rows[8]["base_score"] == rows[9]["base_score"]
    assert all(np.isfinite(r["score"]) and r["score"] < 0 for r in rows.values())


def test_mixture_repeats_small_sources(spark, docs):
    rows = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 8 > 0, "big").alias("source"),
                                    F.lit("a b c d").alias("text"), F.lit(1).alias("epoch"))
    mixed = mixing.mix_sources(rows, max_repeats=2.0)
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts["big"] == 3500 and 990 <= counts[None] <= 1010
    assert mixed.select("row.doc_id").distinct().count() == 4000
    plan = mixing.mixture_plan(rows, entropy=0.6, max_repeats=None, budget_tokens=8000).collect()
    assert -sum(r["weight"] * np.log(r["weight"]) for r in plan) == pytest.approx(0.6, abs=1e-4)
    assert sum(r["passes"] * r["tokens"] for r in plan) == pytest.approx(8000)


def test_repeated_blocks_leave_the_later_document(docs):
    assert line_dedup.repeated_blocks([5, 6, 7, 1, 2, 3], [5] * 6, [1, 2, 3, 5, 6, 7], 8) == [0, 1, 2, 3, 4, 5]
    assert line_dedup.repeated_blocks([1, 9, 2], [2, 9, 2], [1, 8, 2], 8) == []
    rows = line_dedup.delete_repeated_blocks(docs).collect()
    assert len(rows) == docs.count()
    text = {r["row"]["doc_id"]: r["text"] for r in rows}
    kept = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert text[1] == kept[1] and text[2] == "" and text[5] is None and text[4] == kept[4]
    assert text[11] == kept[11] and text[12] == kept[12].split("\n")[0]


def test_a_long_passage_that_crosses_short_lines_is_found():
    passage, short = [11, 12, 13, 14, 15], [1, 2, 3]
    words = {line: 10 for line in passage} | {line: 2 for line in short}
    for left, right in (([11, 90, 1], [1, 91, 11]), (passage + short[:1], short[:1] + passage),
                        ([11, 1, 90, 2, 92, 3], [1, 91, 2, 93, 3, 94, 11])):
        found = line_dedup.repeated_blocks(left, [words.get(x, 3) for x in left], right, 8)
        assert found == [k for k, line in enumerate(left) if line in passage]


def test_lines_in_opposite_order_take_little_time():
    lines = list(range(20_000))
    start = time.monotonic()
    assert line_dedup.repeated_blocks(lines, [9] * len(lines), lines[::-1], 8) == lines
    assert time.monotonic() - start < 10


def test_repeated_blocks_equal_all_runs():
    rng = random.Random(6)
    for _ in range(500):
        left, right = ([rng.randrange(7) for _ in range(rng.randrange(12))] for _ in range(2))
        words = [(0, 1, 2, 3, 5, 8, 3)[x] for x in left]
        runs = [range(a, a + n) for a in range(len(left)) for b in range(len(right)) for n in range(1, 13)
                if a + n <= len(left) and left[a:a + n] == right[b:b + n] and sum(words[a:a + n]) >= 8]
        assert line_dedup.repeated_blocks(left, words, right, 8) == sorted({k for run in runs for k in run})


def test_a_block_is_found_whoever_held_its_lines_before(spark):
    texts = ["one two three four five", "six seven eight nine ten", "one two three four five\nsix seven eight nine ten\n",
             "own line\none two three four five\nsix seven eight nine ten\n"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["row"]["doc_id"]: r["text"] for r in line_dedup.delete_repeated_blocks(rows).collect()}
    assert found == dict(enumerate([*texts[:3], "own line"]))


def test_language_shares(spark):
    rng = random.Random(3)
    makers = {"aa": ["ka", "lo", "mi"], "bb": ["thr", "ing", "ough"]}
    texts = {n: " ".join("".join(rng.choices(m, k=3)) for _ in range(60)) for n, m in makers.items()}
    rows = spark.createDataFrame([(k, texts[n], n) for k, n in enumerate(["aa", "bb"] * 20)], "doc_id long, text string, lang string")
    labels, model = languages.trigram_model(rows, "text", "lang", "doc_id")
    asked = spark.createDataFrame([(1, texts["aa"]), (2, texts["aa"] + " " + texts["bb"]), (3, None), (4, "12 -")], "doc_id long, text string")
    found = {r["doc_id"]: r for r in languages.identify_languages(asked, labels, model).collect()}
    assert found[1]["lang_pred"] == "aa" and found[1]["score"] > 0.99 and set(found[2]["lang_shares"]) == {"aa", "bb"}
    assert found[3]["lang_pred"] == found[4]["lang_pred"] == "und" and found[3]["score"] == 0


def test_only_texts_in_learned_languages_stay(spark):
    texts = ["the cat sat on the mat and the dog sat on the cat"] * 20 + ["Быстрая лиса прыгает через собаку", "12 -", None]
    rows = spark.createDataFrame([(k, t, "en" if k < 20 else None) for k, t in enumerate(texts)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, rows, "")
    assert {r["doc_id"] for r in kept.collect()} == set(range(20))
    unlabelled = corpus_pipeline.keep_known_languages(spark, rows.withColumn("lang", F.lit(None).cast("string")), "")
    assert {r["doc_id"] for r in unlabelled.collect()} == set(range(21))


def test_quality_measures_and_verdict(docs):
    words = [b"a", b"b", b"c", b"d", b"e", b"f", b"g", b"h"]
    assert quality.repeated_window_words(words + [b"x"] + words) == 16 and quality.repeated_window_words(words) == 0
    assert quality.text_measures("a #b\nx\n\nx\n") == (4, 5, 1, 1, 0)
    rows = {r["doc_id"]: r for r in quality.quality_cascade(docs).collect()}
    assert rows[4]["kept"] and rows[4]["rejected_by"] is None
    assert rows[5]["base_failed"] and not rows[5]["kept"] and rows[5]["n_words"] == 0


def test_page_text():
    page = """<nav>menu</nav><script>if (a < b) "</p>"</script><main><h1>Title</h1><p>One &amp;
        two<br>three<div class='user-comments'><p>nice!</p></div><aside>ad</aside><p>End</main><footer>f</footer>"""
    assert pages.text_lines(page) == (["Title", "One & two three", "End"], True)
    assert pages.text_lines(None) == ([], False) and pages.text_lines("<a href='x>text")[1] is False


def test_ids_made_from_titles_keep_their_text():
    body = """<h2 id="search-methods">Search</h2><section id="related-work">Others</section><p id=notice-period>Notice</p>"""
    kept = ["Search", "Others", "Notice"]
    assert pages.text_lines(body)[0] == pages.text_lines(f"<article>{body}</article>")[0] == kept
    assert pages.text_lines("<article><h2 id='related'>Related</h2><p class='ad'>Buy</p></article>")[0] == ["Related"]
    assert pages.text_lines("<div id='comments'>Nice</div><p data-id='search'>Text</p>")[0] == ["Text"]


def test_shared_template_lines_are_deleted(spark):
    rows = [(k, f"http://h.example/{k}", f"<div>Site name</div><p>Text {k} of its own</p><p>More {k}</p><div>All rights</div>")
            for k in range(6)] + [(7, None, None)]
    found = {r["page_id"]: r["text"] for r in pages.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()}
    assert found[2] == "Text 2 of its own\nMore 2" and found[7] == ""


def test_only_names_of_comments_and_the_like_drop_text():
    page = """<article><div class="related-work">Others</div><p class="search methods">Index</p><p class="comment-list">Nice</p>
        <p class="share-buttons">Send</p><p class="socialHistory">Past</p></article>"""
    assert pages.text_lines(page)[0] == ["Others", "Past"]


def test_a_teaser_in_an_article_element_hides_nothing():
    story = "<p>A long story that stands outside any article element.</p>"
    assert len(pages.text_lines(f"<article>Teaser</article>{story}")[0]) == 2
    assert pages.text_lines(f"<p>Teaser</p><article>{story}</article>")[1] is True


def _common_length(left, right):
    best = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, x in enumerate(left):
        for j, y in enumerate(right):
            best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
    return best[-1][-1]


def test_common_lines_are_a_longest_common_subsequence():
    rng = random.Random(11)
    for _ in range(500):
        left, right = ([str(rng.randrange(6)) for _ in range(rng.randrange(25))] for _ in range(2))
        found = [line for line, common in zip(left, pages.common_lines(left, right), strict=True) if common]
        rest = iter(right)
        assert all(line in rest for line in found) and len(found) == _common_length(left, right)


def test_long_pages_are_compared_in_little_memory():
    left = [str(k) for k in range(50_000)]
    right = left[25_000:] + left[:25_000]
    tracemalloc.start()
    assert pages.common_lines(left, right).sum() == 25_000
    assert tracemalloc.get_traced_memory()[1] < 100_000_000
    tracemalloc.stop()


def test_template_lines_go_however_pages_are_spread(spark):
    template = "".join(f"<div>Template {k}</div>" for k in range(25))
    own = {k: [f"Paragraph {k} {i}" for i in range(3)] for k in range(100)}
    rows = [(k, f"http://h.example/{k:03}", template + "".join(f"<p>{x}</p>" for x in own[k])) for k in own]
    rows += [(100 + k, f"http://h.example/{k:03}?copy", rows[k][2]) for k in range(5)]  # copies are no template
    rows += [(200, "http://alone.example/", "<p>Only page</p>"), (201, None, ""), (201, None, "")]
    table = spark.createDataFrame([(*row, "x", 1) for row in rows], "page_id long, url string, html string, host string, place int")
    expected = sorted([(k, "\n".join(own[k % 100])) for k in range(105)] + [(200, "Only page"), (201, ""), (201, "")])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for tasks in (1, 7):
            spark.conf.set("spark.sql.shuffle.partitions", tasks)
            found = pages.extract_main_text(table.repartition(tasks)).collect()
            assert sorted((r["page_id"], r["text"]) for r in found) == expected
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert pages.extract_main_text(table.limit(0)).count() == 0


def test_pages_with_an_article_are_compared_too(spark):
    """Made-up pages: neighbours tell the template from a heading above the article; repeated article lines stay."""
    page = """<nav>Home</nav><div>Site name</div><h1>Heading {0}</h1><p class="ad">Offer {1}</p>
        <article><p>A story that is number {0} of all.</p><p>As we said before.</p></article><div>All rights</div>"""
    rows = [(k, f"http://h.example/{k}", page.format(k, k)) for k in range(4)]
    rows += [(4, "http://h.example/2/again", page.format(2, "of another day")), (5, "http://alone.example/", page.format(5, 5))]
    found = {r["page_id"]: r for r in pages.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for k, number in enumerate((0, 1, 2, 3, 2)):
        assert found[k]["text"] == f"Heading {number}\nA story that is number {number} of all.\nAs we said before."
        assert found[k]["n_shared_lines"] == 3
    assert found[5]["text"] == "A story that is number 5 of all.\nAs we said before." and found[5]["n_shared_lines"] == 0


def test_archives_give_every_page_back(spark):
    same = "é" * 600
    rows = [(1, "http://a.example/x", same), (2, "http://b.a.example/", same), (3, None, same), (4, "http://a.example/x", "short"),
            (5, "http://a.example/y", "short"), (6, "mailto:x", None)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = new_run_dir(spark, "test_archives")
    found = {r["page_id"]: r for r in archives.read_captures(table, archives.write_archives(table, folder), folder).collect()}
    assert set(found) == {1, 2, 3, 4, 5, 6}
    assert [found[k]["refers_to"] for k in range(1, 7)] == [3, 3, None, None, None, None]
    assert bytes(found[3]["payload"]).decode() == same and bytes(found[5]["payload"]) == b"short"
    assert found[1]["payload_digest"] == hashlib.sha1(same.encode()).hexdigest() and found[1]["payload_bytes"] == 1200


def test_pipeline_keeps_clean_documents_once(spark, docs):
    folder = new_run_dir(spark, "test_pipeline")
    docs.write.parquet(f"{folder}/documents.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stored(stage(spark, kept, folder), "test_stage")
        assert kept.columns == docs.columns
    ids = {r["doc_id"] for r in kept.collect()}
    assert {1, 4, 10, 11, 12} <= ids and not ids & {2, 5, 6, 7}  # 2 is a copy of 1; the others hold no word
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, folder).collect()} == ids


def test_stored_tables_send_long_texts_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pd.DataFrame({"n": [int(batch["text"].str.len().sum())]})

    before = spark.conf.get(BATCH_BYTES[0])
    texts = spark.range(0, 60, 1, 1).select(F.expr("repeat('word ', 200000)").alias("text"))
    found = [r.n for r in stored(texts.mapInPandas(sizes, "n long"), "batch_sizes").collect()]
    assert sum(found) == 60_000_000 and max(found) < 12_000_000
    assert spark.conf.get(BATCH_BYTES[0]) == before
