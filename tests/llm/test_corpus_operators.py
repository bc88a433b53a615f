"""Corpus operators against brute force on small made-up documents, with nulls, empty texts, copies and clashing columns."""

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cauce.llm import bpe, exact_copies, html_text, near_copies, packing, quality_model, quality_rules, repeated_text, token_counts, token_files
from cauce.session import scratch_path

SCHEMA = "doc_id long, text string, kept string, spans string, n_chars long"


def _texts() -> dict[int, str | None]:
    # Made-up texts: prose of random words, copies, near copies, shared passages and odd rows.
    pick = random.Random(3)
    words = ["the", "of", "and", "river", "stone", "walks", "Évora", "küche", "slow", "green", "lamp", "it's", "sky", "12", "under"] + [f"w{i}x" for i in range(200)]

    def prose(n):
        return " ".join(pick.choice(words) for _ in range(n))

    base, passage = prose(120), prose(40)
    near = base.split()
    near[60] = "changed"
    texts = [base, base, " ".join(near), base.replace(" ", "  \n", 3), passage + " " + prose(50), prose(50) + "\n" + passage, prose(3), prose(3000)]
    texts += [None, "", "", " \t\n", "a" * 350, "x", "<|endoftext|> a  b", "日本語 テスト 🎉 " * 30, "tail ", "one two"]
    return dict(enumerate(texts))


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "extra", "extra", len(t or "")) for i, t in texts.items()], SCHEMA).repartition(3)


def test_exact_copies_match_grouping_by_normalised_text(docs, texts):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    want = {(i, g[0], len(g), i == g[0], hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert {tuple(r) for r in exact_copies.mark_copies(docs).collect()} == want
    kept = exact_copies.drop_copies(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {g[0] for g in groups.values()}


def test_one_of_repeated_rows_stays(spark):
    rows = spark.createDataFrame([(1, "same"), (1, "same"), (None, "same")], "doc_id long, text string")
    assert sorted(r.kept for r in exact_copies.mark_copies(rows).collect()) == [False, False, True]


def test_later_copies_of_passages_match_brute_force(docs, texts):
    seen, want = set(), {}
    for i, t in texts.items():
        data = (t or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(data[at : at + 100])
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        want[i] = (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest())
    assert {r[0]: tuple(r)[1:] for r in repeated_text.measure_repeats(docs).collect()} == want
    cut = {r.doc_id: r for r in repeated_text.drop_repeats(docs).collect()}
    assert cut.keys() == texts.keys() and cut[7].text == texts[7] and cut[1].text == "" and cut[1].n_chars == 0


def test_near_copies_share_a_class(docs):
    classes = {r.doc_id: r.class_id for r in near_copies.classify(docs).collect()}
    assert classes[0] == classes[1] == classes[2] == classes[3] == 0
    assert len({classes[i] for i in (0, 4, 5, 6, 7, 12, 13, 15)}) == 8


def test_quality_counts_match_plain_python(docs, texts):
    for r in quality_rules.judge_documents(docs).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = defaultdict(list)
        for i in range(len(words) - 7):
            windows[tuple(words[i : i + 8])].append(i)
        repeated = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (r.base_failed and r.kept)


def test_long_prose_of_other_languages_is_kept(spark):
    # Made-up texts: random words of Russian, Greek and Finnish, and nonsense with a common English word at every second place.
    pick = random.Random(4)
    russian = "и в не на что он как это река камень идёт медленно зелёный свет под небом дом старый вода человек".split()
    greek = "και το να της η που με για ποτάμι πέτρα αργά πράσινο φως κάτω ουρανός σπίτι παλιό νερό άνθρωπος δρόμος".split()
    finnish = "ja on ei se että hän oli joki kivi kulkee hitaasti vihreä valo alla taivas talo vanha vesi ihminen tie".split()
    texts = [" ".join(pick.choice(words) for _ in range(300)) + "." for words in (russian, greek, finnish)]
    texts.append(" ".join(f"the {pick.choice(finnish)}" for _ in range(150)) + ".")
    judged = quality_rules.judge_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: (r.base_failed, r.kept) for r in judged.collect()} == {0: (False, True), 1: (False, True), 2: (False, True), 3: (False, False)}


def test_forced_boundary_encoding_equals_the_library(docs, texts):
    path = bpe.tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for r in bpe.round_trip(docs, path).collect():
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest() and r.n_tokens == len(ids)
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_token_files_give_back_what_the_library_encodes(spark, docs, texts):
    path, folder = bpe.tokenizer_file("byte_bpe_50k.json"), scratch_path(spark, "tokens")
    library, start = Tokenizer.from_file(path), 0
    read = {r.doc_id: r for r in token_files.read_tokens(token_files.write_tokens(docs, folder, path), folder).collect()}
    for i in sorted(texts):
        ids = np.array([*library.encode(texts[i] or "", add_special_tokens=False).ids, 2], "<u4")
        assert (read[i].start, read[i].n_tokens, read[i].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_packing_leaves_no_gaps_and_loses_nothing(docs, texts):
    path = bpe.tokenizer_file("word_bpe_49k.json")
    rows = packing.pack_documents(docs, path).toPandas().sort_values(["sequence_id", "offset"])
    library, expected = Tokenizer.from_file(path), []
    for i, text in texts.items():
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        expected += [(i, piece, at, len(ids[at : at + 2048]), zlib.crc32(ids[at : at + 2048].tobytes())) for piece, at in enumerate(range(0, len(ids), 2048))]
    assert sorted(rows[["doc_id", "piece", "start", "length", "ids_crc32"]].itertuples(index=False, name=None)) == expected
    ends = (rows.offset + rows.length).groupby(rows.sequence_id).shift(fill_value=0)
    assert (rows.offset == ends).all() and (rows.offset + rows.length).max() <= 2048
    assert rows.sequence_id.nunique() == -(-rows.length.sum() // 2048)
    assert set(rows.doc_id) == set(range(docs.count()))


def test_bounded_best_fit_closes_the_fullest():
    fit = packing.BestFit(capacity=10, open_limit=2)
    assert [fit.place(n)[0] for n in (9, 6, 7, 1)] == [0, 1, 2, 2]  # sequence 0 was the fullest of three and closed


def test_few_open_sequences_cost_little_space(spark):
    # Made-up lengths: 20,000 pieces, so every group closes most of its sequences on the way.
    pieces = spark.range(20_000).selectExpr("id AS doc_id", "1 + pmod(xxhash64(id), 1200) AS length")
    rows = packing.pack(pieces).toPandas()
    assert (rows.groupby("sequence_id").length.sum() <= 2048).all() and not rows.duplicated(["sequence_id", "offset"]).any()
    assert len(rows) == 20_000 and rows.sequence_id.nunique() <= 1.01 * rows.length.sum() / 2048


def test_token_counts_match_a_search_over_all_segmentations():
    scores = {"▁": -2.0, "▁a": -1.0, "ab": -1.5, "b": -1.2, "a": -1.1, "abb": -2.2}

    def best(text):
        if not text:
            return 0.0, 0
        options = [(best(text[: -len(p)])[0] + s, best(text[: -len(p)])[1] + 1) for p, s in scores.items() if text.endswith(p)]
        return max(options, key=lambda x: x[0]) if options else (best(text[:-1])[0] - 25.0 * len(text[-1].encode()), best(text[:-1])[1] + len(text[-1].encode()))

    words = ["a", "ab", "abb", "abba", "b", "é", "abé", "bab"]
    assert token_counts.count_words(words, scores) == {w: best("▁" + w)[1] for w in words}


def test_page_text_is_the_article():
    page = (
        "<html><head><title>t</title><script>var a='</p>'</script></head><body><nav>menu</nav><div class='ad'>buy</div><article><h1>A &amp; b</h1><p>one <b>two</b>\n three"
        "<p class=notice>cookies<p>four<section id='comments'>me too</section></article><footer>end</footer></body></html>"
    )
    assert html_text.page_text(page) == "A & b one two three four"


@pytest.mark.parametrize(
    "around",
    ["<div class='has-sidebar no-banner'>{}</div>", "<div class='sidebar'>{}</div>", "<form id=f>{}</form>", "<nav>menu{}", "<span class=ad>buy{}", "<ul><li class=ad>buy<li>{}</ul>"],
)
def test_an_article_stays_whatever_stands_around_it(around):
    article = "<article><p class='share-price'>one two</p><form>mail</form><div class='ad'>buy<nav>more</div>three</article>"
    teaser = "<aside><div class='related'><article>teaser</article></div></aside>"
    assert html_text.page_text("<body>" + teaser + around.format(article + "<div class=comments><article>a much longer comment</article></div>")) == "one two three"


def test_text_without_an_article_stays_in_a_form_and_beside_comments():
    page = "<form><nav>menu</nav><p>The text of the page</p><select><option>x</select></form><div class=comments><article>a comment that is longer than the page</article></div>"
    assert html_text.page_text(page) == "The text of the page"


def test_pages_without_an_article_keep_what_is_unique_on_their_host(spark):
    shared = " ".join(f"menu{i}" for i in range(12))
    rows = [(i, "http://a.example/x", f"<div>{shared}</div><div>page{i} tells{i} something{i} else{i}</div>") for i in (1, 2)] + [(3, None, None), (4, "bad", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_text.extract_text(pages).collect()}
    assert got == {1: "page1 tells1 something1 else1", 2: "page2 tells2 something2 else2", 3: "", 4: ""}


def test_copies_of_a_page_and_quoted_sentences_keep_their_text(spark):
    # Made-up pages: one host has a page at three addresses only, the other a menu on all pages and a quote on two.
    menu, quote, copied = (" ".join(f"{name}{i}" for i in range(12)) for name in ("menu", "quote", "copied"))
    own = {i: f"page{i} tells{i}" + f" {quote}" * (i in (4, 5)) for i in range(4, 11)}
    rows = [(i, f"http://copies.example/{i}", f"<p>{copied}</p>") for i in (1, 2, 3)]
    rows += [(i, f"http://quotes.example/{i}", f"<div>{menu}</div><p>{text}</p>") for i, text in own.items()]
    rows += [(i, f"http://quotes.example/{i}", f"<div>{menu}</div><p>{own[10]}</p>") for i in range(11, 20)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_text.extract_text(pages).collect()}
    assert got == dict.fromkeys((1, 2, 3), copied) | own | dict.fromkeys(range(11, 20), own[10])


def test_suffix_order_matches_sorting_all_suffixes():
    pick = np.random.default_rng(5)
    codes, offsets = pick.integers(0, 2, 600), np.array([0, 0, 5, 250, 251, 600])
    ranks = html_text.suffix_ranks(codes, offsets)
    starts = {i: tuple(codes[i : i + 8]) for i in range(593)}
    shared = {i for i in starts if list(starts.values()).count(starts[i]) > 1 and i + 8 <= min(end for end in offsets if end > i)}
    assert set(np.flatnonzero(ranks >= 0)) == shared
    in_order = sorted(shared, key=lambda i: starts[i])
    assert all((ranks[i] < ranks[j]) == (starts[i] < starts[j]) for i, j in zip(in_order, in_order[1:], strict=False))


@pytest.mark.parametrize("group_pages", [200, 10])
def test_runs_of_the_host_are_found_on_pages_with_an_article_too(spark, monkeypatch, group_pages):
    # Made-up pages: all of a host have one menu, one request to subscribe and one paragraph; every page has a quote of its own.
    monkeypatch.setattr(html_text, "GROUP_BYTES", 100)
    monkeypatch.setattr(html_text, "GROUP_PAGES", group_pages)
    menu, request, paragraph = (" ".join(f"{name}{i}" for i in range(10)) for name in ("menu", "subscribe", "law"))
    quotes, own = ({i: " ".join(f"{name}{i}x{k}" for k in range(n)) for i in range(40)} for name, n in (("quote", 9), ("own", 30)))
    rows = [
        (i, f"http://news.example/{i}", f"<nav>{menu}</nav><article><p>{paragraph}<p>{own[i]}<div class=newsletter-box>{request}</div><p class=share-price>{quotes[i]}</p><p>end{i}</article>")
        for i in range(40)
    ]
    got = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: (r.text, r.n_shared) for r in got} == {i: (f"{paragraph} {own[i]} {quotes[i]} end{i}", 30) for i in range(40)}


def test_quality_model_ranks_held_out_documents(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{base}/labels.parquet")
    rows = quality_model.document_scores(spark, base).where("held_out").join(labels, "doc_id").toPandas()
    good, bad = rows.score[rows.quality == 1].to_numpy(), rows.score[rows.quality == 0].to_numpy()
    assert (good[:, None] > bad[None]).mean() > 0.95


def test_every_operator_takes_an_empty_table(spark, docs):
    none = docs.limit(0)
    word, byte = bpe.tokenizer_file("word_bpe_49k.json"), bpe.tokenizer_file("byte_bpe_50k.json")
    folder = scratch_path(spark, "tokens")
    results = [exact_copies.mark_copies(none), repeated_text.measure_repeats(none), near_copies.classify(none), quality_rules.judge_documents(none), bpe.round_trip(none, word)]
    results += [packing.pack_documents(none, word), token_files.read_tokens(token_files.write_tokens(none, folder, byte), folder)]
    assert [r.count() for r in results] == [0] * len(results)


def test_pipeline_packs_what_its_stages_keep(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    packed = corpus_pipeline.run(spark, base)
    assert 0 < packed.select("doc_id").distinct().count() < spark.read.parquet(f"{base}/documents.parquet").count()
