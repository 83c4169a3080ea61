"""Corpus operators against brute force, other libraries and round trips, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from exomelake.llm import ann, bpe, html, language, licenses, ngram_join, packing, passages, repeats, substrings, topk, vectors
from exomelake.llm.common import tokenizer_spec
from exomelake.llm.sequences import flat

SCHEMA = "doc_id long, text string, lang string, doc string, part int"


def frame(spark, texts):
    """Documents with further columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "en", "x", i) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    base = ["".join(rng.choice("ab é") for _ in range(300)) for _ in range(3)] + ["a" * 500, "ab " * 200, "word\n" * 120]
    made = ["".join(rng.choice(base)[rng.randint(0, 200) :][: rng.randint(0, 300)] for _ in range(rng.randint(1, 5))) for _ in range(60)]
    return [*made, None, "", " \n\t", "one", made[0], made[0], "z" * 40_000]


def without_repeats(sequences, ids=None, window=50):
    ids = ids or range(len(sequences))
    first = {}
    for doc, s in zip(ids, sequences, strict=True):
        for i in range(len(s) - window + 1):
            first[s[i : i + window]] = min(doc, first.get(s[i : i + window], doc))
    for doc, s in zip(ids, sequences, strict=True):
        gone = np.zeros(len(s), bool)
        for i in range(len(s) - window + 1):
            if first[s[i : i + window]] < doc:
                gone[i : i + window] = True
        yield len(s), int(gone.sum()), [x for x, g in zip(s, gone, strict=True) if not g]


def test_passages_match_brute_force(spark, texts):
    found = {r.doc_id: r for r in passages.remove_passages(frame(spark, texts)).collect()}
    words = [tuple(re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode())) for t in texts]
    for doc, (size, gone, kept) in enumerate(without_repeats(words)):
        assert (found[doc].n_symbols, found[doc].n_removed, bytes(found[doc].kept)) == (size, gone, b" ".join(kept))


def test_substrings_match_brute_force(spark, texts):
    found = {r.doc_id: r for r in substrings.remove_substrings(frame(spark, texts)).collect()}
    for doc, (size, gone, kept) in enumerate(without_repeats([(t or "").encode() for t in texts])):
        assert (found[doc].n_symbols, found[doc].n_removed, bytes(found[doc].kept)) == (size, gone, bytes(kept))
        assert found[doc].doc == "x"


def test_search_for_repeats_holds_little_more_than_its_paths():
    rng = np.random.default_rng(1)
    made_up = pa.array([rng.integers(97, 123, 1 << 18, np.uint8).tobytes() for _ in range(64)], pa.binary())
    batch = pa.record_batch({"doc": np.arange(64), "copy": np.zeros(64, np.int64), "text": made_up})
    tracemalloc.start()
    found = sum(len(flat(pa.Table.from_batches([b]), "node")) for b in repeats.find_paths(iter([batch]), False, 50, 16, 61))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found > 900_000 and peak < 90e6


@pytest.mark.parametrize(("remove", "split"), [(passages.remove_passages, str.split), (substrings.remove_substrings, str.encode)])
def test_rows_that_share_an_id_or_have_none_keep_their_own_text(spark, remove, split):
    rng = random.Random(8)
    story = [" ".join(rng.choices("abcdefgh", k=60)) for _ in range(6)]
    rows = [(5, story[0]), (5, story[1]), (None, story[2]), (None, story[3]), (None, f"{story[2]} {story[0]}"), (2, story[4]), (7, f"{story[1]} {story[5]}"), (5, story[4]), (5, story[0])]
    # Columns with the names of the result's own ones give way to them.
    table = spark.createDataFrame([(d, t, i, "x") for i, (d, t) in enumerate(rows)], "doc_id long, text string, row int, kept string")
    found = {r.row: r for r in remove(table).collect()}
    expected = without_repeats([tuple(split(t)) for _, t in rows], [10**9 if d is None else d for d, _ in rows])
    assert len(found) == len(rows)
    for i, (size, gone, kept) in enumerate(expected):
        text = bytes(kept) if split is str.encode else " ".join(kept).encode()
        assert (found[i].n_symbols, found[i].n_removed, bytes(found[i].kept)) == (size, gone, text)


def test_similar_groups_match_brute_force(spark):
    rng, texts = random.Random(5), []
    for i in range(150):
        words = [f"w{random.Random(i % 7 * 100 + j).randint(0, 50)}" for j in range(60)]
        for _ in range(rng.randint(0, 3)):
            words[rng.randint(0, 59)] = f"X{rng.randint(0, 9)}"
        texts.append(" ".join(words[: rng.randint(50, 60)]))
    texts = [*texts, None, "", "One two", "one TWO", texts[3]]
    sets, parent, holders = [], list(range(len(texts))), defaultdict(list)

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for doc, text in enumerate(texts):
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
        shared = Counter(o for g in sets[doc] for o in holders[g])
        for g in sets[doc]:
            holders[g].append(doc)
        for other, n in shared.items():
            if 100 * n >= 80 * (len(sets[doc]) + len(sets[other]) - n):
                a, b = root(doc), root(other)
                parent[max(a, b)] = min(a, b)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_groups(frame(spark, texts)).collect()}
    assert found == {d: (len(s), root(d)) for d, s in enumerate(sets)}


def test_encoding_equals_the_tokenizers_library(spark, texts):
    spec = tokenizer_spec(spark, "word_bpe_49k.json")
    known = Tokenizer.from_str(spec.value)
    odd = [*texts, "Σας ΣΑΣ İé\x1c a　b", "x<|endoftext|>y", "don't 12,5", "supercalifragilistic" * 60]
    for row in bpe.token_digests(frame(spark, odd), spec).collect():
        ids = known.encode(odd[row.doc_id] or "", add_special_tokens=False).ids
        text = known.decode(ids, skip_special_tokens=False)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_long_words_stream_and_decode_to_the_same_text():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        spec = f.read()
    transducer, decoder, letters = bpe.Transducer(spec), bpe.Decoder(spec), bpe.byte_letters()
    word = "".join(random.Random(1).choice("theinandé漢") for _ in range(3000))
    symbols = [letters[b] for b in word.encode()]
    tokens = list(transducer.tokens(symbols))
    assert tokens == transducer._merge(list(symbols))
    assert "".join(map(decoder.feed, tokens)) + decoder.close() == word


def test_packing_is_whole_and_tight(spark, texts):
    spec = tokenizer_spec(spark, "byte_bpe_50k.json")
    long = [*texts, " ".join(map(str, range(3000))), " " * 1_000_000, "a\n" + "\n" * 1_000_000, "x<|endoftext|>y"]
    rows = packing.pack_pieces(packing.token_pieces(frame(spark, long), spec)).collect()
    known, places = Tokenizer.from_str(spec.value), defaultdict(list)
    tokens = [np.array([*known.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for t in long]
    for r in rows:
        ids = tokens[r.doc_id]
        assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())
        places[r.sequence_id].append((r.offset, r.length))
    for place in places.values():
        ends = np.cumsum([n for _, n in sorted(place)])
        assert [o for o, _ in sorted(place)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert len(places) <= sum(r.length for r in rows) / 2048 + 2


def test_local_search_empties_bins():
    bins = packing.pack_sizes(np.array([6, 5, 5, 4, 4, 3, 3]), 10)
    assert len(bins) == 3 and sorted(i for b in bins for i in b) == list(range(7))


def test_language_of_held_out_texts(spark):
    words = {"en": "the of and with from house water", "de": "der und das mit von haus wasser", "fr": "le et les avec dans maison eau"}
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(words[lang].split(), k=12)), lang) for i, lang in enumerate(rng.choices(list(words), k=120))]
    model = language.fit_language_model(spark.createDataFrame(rows[:80], "doc_id long, text string, lang string"))
    tested = [*rows[80:], (998, None, None), (999, "12 !", None), (997, "wasserhaus", None)]
    found = {r.doc_id: r for r in language.predict_language(spark.createDataFrame(tested, "doc_id long, text string, lang string"), model).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows[80:])
    assert found[998].lang_pred == found[999].lang_pred == "und" and found[997].lang_pred == "de"


def test_rare_languages_are_learned_from_all_their_rows(spark):
    rng = random.Random(3)
    common = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(300)]
    rows = [(i, " ".join(rng.choices(common, k=20)), "en") for i in range(2000)] + [(5000 + i, "вода дом и на", "ru") for i in range(2)]
    schema = "doc_id long, text string, lang string"
    model = language.fit_language_model(spark.createDataFrame(rows, schema), documents=40)
    tested = spark.createDataFrame([(1, "дом на вода", None), (2, " ".join(common), None)], schema)
    found = {r.doc_id: r for r in language.predict_language(tested, model).collect()}
    assert (found[1].lang_pred, found[2].lang_pred) == ("ru", "en") and found[1].score > 0.9


def test_licenses_named_and_quoted(spark):
    quoted = "x " + licenses.NOTICES["mit"]
    rows = {r.doc_id: r for r in licenses.scan_licenses(frame(spark, ["See the MIT License, CC-BY.", quoted, None, "the of and"])).collect()}
    assert (rows[0].n_base, rows[0].first_word, rows[0].last_word, rows[0].labels) == (2, 2, 4, "cc-by,mit")
    assert (rows[1].base_labels, rows[1].labels, rows[1].score, rows[1].first_word) == ("", "mit", 1.0, None)
    assert (rows[2].n_words, rows[2].labels, rows[3].score) == (0, "", 0.0)


def test_page_text_without_site_templates(spark):
    page = '<body><div class=top><a href=x>Home</a></div><div><h1>A{0}</h1><p>Story {0} &amp; <b>mo</b>re</div><div><p>About us</p></div>'
    rows = [(i, f"http://h.x/{i}", page.format(i)) for i in range(12)]
    rows += [(90, None, None), (91, "http://y.z/", "<nav>n</nav><article><p>T<script>'</p>'</script>ext<div class='ad x'>buy</div></article>")]
    found = {r.page_id: r.text for r in html.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[i] == f"A{i} Story {i} & more" for i in range(12))
    assert found[90] == "" and found[91] == "Text"


def page_text(spark, pages):
    """The text of each page of one site."""
    rows = [(i, f"http://h.x/{i}", page) for i, page in enumerate(pages)]
    return [r.text for r in html.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_site_blocks_go_from_articles_and_text_beside_them_stays(spark):
    block = "<div><p>Follow us for all the news of the day</p></div>"
    pages = [f"<body><main>{block}<p>Story {i}</p></main>" for i in range(6)]
    pages += [f"<body><article><p>Tale {i}</p><p>Once more.</p>{block}</article>" for i in range(6)]
    pages += [f"<body><div><p>Long report {i}</p></div><article><a href=x>Read on</a></article>" for i in range(6)]
    # The same article with other surroundings.
    pages += [f"<body><div>Seen {i}</div><article><div><p>A text in many places</p></div></article>" for i in range(6)]
    found = page_text(spark, pages)
    assert found[:6] == [f"Story {i}" for i in range(6)]
    assert found[6:12] == [f"Tale {i} Once more." for i in range(6)]
    assert found[12:18] == [f"Long report {i}" for i in range(6)]
    assert all("A text in many places" in text for text in found[18:])


def test_labels_rule_out_parts_but_not_the_page(spark):
    parts = "<div class='cookie-notice'>We use cookies</div><article><p>A story of some length</p></article><div id=comments>First!</div>"
    wrappers = ["div class='site has-sidebar'", "div id=search-results", "div class=search", "form action=x"]
    assert page_text(spark, [f"<body><{w}>{parts}</{w.split()[0]}>" for w in wrappers]) == ["A story of some length"] * 4
    assert page_text(spark, ["<div class=widget><p>A report without an article</p></div><div class=share>Share</div>"]) == ["A report without an article"]


def test_blocks_on_few_pages_of_a_large_site_go(spark):
    pages = [f"<body>{'<div>Menu of a section</div>' if i < 5 else ''}<div><p>Story {i}</p></div>" for i in range(80)]
    assert page_text(spark, pages) == [f"Story {i}" for i in range(80)]


def test_vector_searches(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(400, 8)).astype(np.float32)
    points[50:80] = points[0]
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)] + [(900, None), (901, [float("nan")] * 8), (902, [None] * 8)]
    table = vectors.usable(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = defaultdict(list)
    for r in topk.exact_top_k(table, table.where("vec_id % 100 = 0"), size=128).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    whole = np.floor(1024 * points.astype(float)).astype(int)
    for query in range(0, 400, 100):
        score = whole @ whole[query]
        order = [i for i in np.lexsort((np.arange(400), -score)) if i != query][:10]
        assert found[query] == [(i, score[i]) for i in order]
    near = defaultdict(set)
    for r in ann.approximate_top_k(table, table.where("vec_id % 20 = 0"), cells=4, size=128).collect():
        near[r.query_id].add(r.vec_id)

    top = lambda q: set([i for i in np.lexsort((np.arange(400), -(points.astype(float) @ points[q]))) if i != q][:20])
    assert np.mean([len(near[q] & top(q)) / 20 for q in range(0, 400, 20)]) >= 0.9


def test_exact_search_sends_no_copied_queries_to_every_executor(spark):
    points = np.random.default_rng(5).integers(-9, 9, (300, 4))
    table = spark.createDataFrame([(i, [x / 1024 for x in p.tolist()]) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        found = topk.exact_top_k(table, table.where("vec_id % 3 = 0"), k=2, size=50)
        rows = found.collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    best = {q: [i for i in np.lexsort((np.arange(300), -(points @ points[q]))) if i != q][:2] for q in range(0, 300, 3)}
    assert {(r.query_id, r["rank"], r.vec_id) for r in rows} == {(q, n + 1, i) for q, hits in best.items() for n, i in enumerate(hits)}


class CountedLists:
    """Sorted lists that count the places read."""

    def __init__(self, order):
        self.order, self.read = order, 0

    def __getitem__(self, at):
        found = self.order[at]
        self.read += found.size
        return found


@pytest.mark.parametrize("spread", [1000, 2])
def test_exact_search_reads_no_lists_once_every_vector_is_seen(spread):
    rng = np.random.default_rng(6)
    rows, ids = rng.integers(-spread, spread + 1, (3000, 32)), rng.permutation(3000)
    ids[:20] = ids[20:40]
    lists = CountedLists(np.argsort(rows, axis=0))
    for own in (int(ids[0]), int(ids[50]), -1):
        for k in (1, 10, 5000):
            query = rows[50]
            hits, scores = topk.threshold_search(rows, lists, query, ids, own, k)
            others = ids != own
            best = sorted(zip(-(rows @ query)[others], ids[others], strict=True))[:k]
            assert sorted(zip(-scores, hits, strict=True)) == best
    assert lists.read < 9 * rows.size / 2


def test_exact_search_in_few_or_no_vectors():
    rows, ids = np.array([[3, -1], [0, 2], [3, -1]]), np.array([7, 8, 9])
    search = lambda n, own: sorted(topk.threshold_search(rows[:n], np.argsort(rows[:n], axis=0), rows[0], ids[:n], own, 2)[0].tolist())
    assert [search(3, 7), search(3, 1), search(1, 7), search(1, 1)] == [[8, 9], [7, 9], [], [7]]


@pytest.mark.parametrize("call", [passages.remove_passages, substrings.remove_substrings, ngram_join.similar_groups, licenses.scan_licenses])
def test_empty_tables(spark, call):
    assert call(frame(spark, ["x"]).where(F.lit(False))).count() == 0


def test_each_notice_gets_its_own_label_and_not_that_of_a_related_licence(spark):
    notices = licenses.NOTICES
    older = notices["lgpl"].replace("This program", "This library").replace("version 3", "version 2.1")
    second = notices["gpl"].replace("version 3", "version 2")
    both = f"{notices['isc']} {'other words ' * 40} {notices['agpl']}"
    cases = [(text, {label}) for label, text in notices.items()] + [(older, {"lgpl"}), (second, {"gpl"}), (both, {"isc", "agpl"}), ("free software", set())]
    found = {r.doc_id: r for r in licenses.scan_licenses(frame(spark, [text for text, _ in cases])).collect()}
    for doc, (_, labels) in enumerate(cases):
        assert set(filter(None, found[doc].labels.split(","))) == labels


@pytest.mark.parametrize("tag", ["<font>", "<li><b>", "<article>", "</i><div>"])
def test_pages_with_very_many_unclosed_tags(tag):
    page = html.Page(f"{tag}x" * 100_000)
    page.settled()
    assert page.text(set()).replace(" ", "") == "x" * 100_000
