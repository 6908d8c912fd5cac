"""The training-data operators against brute force, on small made-up rows and odd ones."""

from __future__ import annotations

import itertools
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from linework.llm import decontaminate, html_text, language_id, language_model, mixing, ngram_join, token_codes, toxicity, url_filter, vector_search
from linework.llm.components import components

DOCS = "doc_id bigint, text string, source string, lang string, item bigint, n bigint"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def documents(spark, texts, sources=("a", "b", None)):
    """Documents with columns whose names the operators use themselves."""
    rows = [(i, t, sources[i % len(sources)], "en", 1, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def some_texts(seed=3, count=60):
    """Made-up texts with near copies, exact copies, an empty, a blank and a null one."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.choice((3, 5, 30, 80)))) for _ in range(count)]
    for i in range(0, count, 4):
        near = texts[i].split()
        near[rng.randrange(len(near))] = "Changed"
        texts += [" ".join(near), texts[i].upper()]
    return [*texts, "", " \n ", None, None, texts[0] + " end"]


def test_components_of_chains_stars_and_pairs(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(-5, 300), (7, 7)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100), -5: -5, 300: -5}
    assert components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def near_duplicates(texts):
    def grams(text):
        words = (text or "").encode().lower().split()
        size = min(5, len(words))
        return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()

    sets, parent = [grams(t) for t in texts], list(range(len(texts)))

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((top(a), top(b)))
            parent[high] = low
    return {i: (len(s), top(i)) for i, s in enumerate(sets)}


def test_ngram_join_equals_all_pairs(spark):
    texts = some_texts()
    docs = documents(spark, texts)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.groups(docs).collect()}
    expected = near_duplicates(texts)
    assert found == expected
    kept = ngram_join.keep_one(docs.union(docs))  # every row twice
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({c for _, c in expected.values()})
    assert ngram_join.groups(docs.limit(0)).count() == 0


def test_ngram_join_adds_up_blocks_of_large_sets(spark):
    rng = random.Random(9)
    words = [f"w{i}" for i in range(3_000)]
    texts = []
    for size in (20, 38, 44, 46, 50, 300, 5_000):
        text = rng.choices(words, k=size)
        texts += [" ".join(t) for t in (text, text[: -(size // 9)], text[: -(size // 5)], text[: size // 2])]
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.groups(documents(spark, texts), block_size=40).collect()}  # some pairs lie on both sides of it
    assert found == near_duplicates(texts)


@pytest.mark.parametrize("most", [3, 100])
@pytest.mark.parametrize("rows", [1, 2, 5, 1000])
def test_shared_columns_are_counted_across_batches(rows, most):
    held = {1: [4], 2: [3, 5], 3: [9], 4: [1, 2, 3, 4, 5, 6, 7], 5: [2, 8, 9], 6: [7]}
    entries = np.array([(gram, name, 10) for gram, names in held.items() for name in names for _ in range(1 + name % 3)])
    found = np.concatenate([*ngram_join.shared_columns((entries[i : i + rows] for i in range(0, len(entries), rows)), most)])
    assert found.tolist() == [[gram, name, 10, min(len(names), most)] for gram, names in held.items() if len(names) > 1 for name in names]


def test_packed_sets_are_short_and_whole():
    rng = random.Random(5)
    text = " ".join(rng.choice(["One", "two", "three", "four", "five", "six"]) for _ in range(400)).encode()
    for each in (text, b"again " * 5000):
        grams = ngram_join.shingles(each, 5)
        form = ngram_join.packed(each, grams)
        assert ngram_join.unpacked(form, 5).tolist() == grams.tolist()
        assert len(form) <= grams.nbytes + 1
    assert len(ngram_join.packed(text, ngram_join.shingles(text, 5))) < len(text)


@pytest.mark.parametrize("size", [0, 12_287, 12_288, 16_384, 16_385, 50_000])
def test_blocks_hold_each_ngram_once(size):
    grams = np.unique(np.random.default_rng(size).integers(-(2**63), 2**63 - 1, size))
    cut = dict(ngram_join.blocks(grams, 75))
    whole = cut.pop(-1, None)
    assert (whole is not None) == (size <= 16_384) and bool(cut) == (size >= 12_288)
    assert whole is None or whole.tolist() == grams.tolist()
    assert not cut or np.concatenate([cut[i] for i in range(ngram_join.BLOCKS)]).tolist() == grams.tolist()


def test_decontamination_equals_sliding_windows(spark):
    rng = random.Random(5)
    items = [" ".join(rng.choices("abcdefgh", k=k)) for k in (4, 12, 25, 30)] + ["", None, "Straße, É 1"]
    plain = [" ".join(rng.choices("abcdefghij", k=60)) for _ in range(10)]
    texts = [*plain, f"x {items[1].upper()}! y", f"{plain[0]} {items[2]}", items[3][4:26], items[0], "straße é 1", "straße É 1", "", None]
    word = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    split = lambda t: word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    table = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(items)], "item_id bigint, text string, doc string")
    found = {r["doc_id"]: r for r in decontaminate.overlap(documents(spark, texts), table).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words, hit, seen = split(text), set(), set()
        for name, item in enumerate(map(split, items)):
            size = min(10, len(item))
            windows = {tuple(item[k : k + size]) for k in range(len(item) - size + 1)} if item else set()
            for k in range(len(words) - size + 1):
                if tuple(words[k : k + size]) in windows:
                    hit.update(range(k, k + size))
                    seen.add(str(name))
        assert (found[i]["n_words"], found[i]["n_hit"], found[i]["item_ids"]) == (len(words), len(hit), sorted(seen))
    clean = decontaminate.drop_contaminated(documents(spark, texts), table)
    assert {r["doc_id"] for r in clean.collect()} == {i for i in found if not found[i]["n_hit"]}


def test_decontamination_finds_words_near_their_place(spark):
    items = spark.createDataFrame([(1, "one two three four")], "item_id bigint, text string")
    docs = documents(spark, ["one two x three four", "one x x x x two three four"])
    assert {r["doc_id"]: r["n_hit"] > 0 for r in decontaminate.overlap(docs, items, slack=1).collect()} == {0: True, 1: False}


def test_top_k_equals_sorting_all_scores(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, rng.integers(-3, 4, 5).astype(float).tolist()) for i in range(300)]  # many ties
    odd = [(300, None), (301, [1.0, None, 0.0, 0.0, 0.0]), (302, [math.nan] * 5), (303, [math.inf] * 5), (400, [1.0, 2.0]), (401, [3.0, 4.0])]
    table = vector_search.quantized(spark.createDataFrame(vectors + odd, "vec_id bigint, embedding array<float>"), scale=1)
    found = [tuple(r) for r in vector_search.top_k(table, F.col("vec_id") % 100 == 0, k=7).orderBy("query_id", "rank").collect()]
    expected = []
    for q in (0, 100, 200):
        scores = sorted((-int(np.dot(vectors[q][1], v)), i) for i, v in vectors if i != q)
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:7], 1)]
    assert found == [*expected, (400, 1, 401, 11)]
    assert vector_search.top_k(table.limit(0), F.lit(True)).count() == 0


def test_top_k_keeps_ties_below_a_few_higher_scores(spark):
    scores = [10] * 50 + [12, 14, 16, 18, 20]
    table = spark.createDataFrame([(i, [s]) for i, s in enumerate([1, *scores])], "vec_id bigint, vector array<bigint>")
    found = vector_search.top_k(table, F.col("vec_id") == 0, k=10).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in found] == [(55, 20), (54, 18), (53, 16), (52, 14), (51, 12), *((i, 10) for i in range(1, 6))]


def test_token_codes_round_trip():
    rng = np.random.default_rng(1)
    for ids in (np.zeros(0, np.uint32), rng.integers(0, 50_257, 3_000), rng.integers(0, 2**32, 1_500), np.arange(300)):
        levels, marks, ranks = token_codes.pack(ids.astype(np.uint32))
        assert token_codes.unpack(levels, marks).tolist() == ids.tolist()
        assert [token_codes.token_at(levels, marks, ranks, i) for i in range(len(ids))] == ids.tolist()


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no tokenizer files")
def test_token_files_hold_what_the_tokenizer_gives(spark, scratch):
    from tokenizers import Tokenizer

    texts = ["Hello, world.\nNext line", " two  spaces ", "tab\t and \n newline", "é, ü. ½ 3,4 it's", "\x05 odd", "a b c", "", None, "x" * 5_000, *some_texts()[:9]]
    plain, ids = Tokenizer.from_file(TOKENIZER), []
    path = os.path.join(scratch, "tokens")
    token_codes.write_tokens(documents(spark, texts), path, TOKENIZER)
    found = {r["doc_id"]: r for r in token_codes.read_checksums(spark, path).collect()}
    for i, text in enumerate(texts):
        own = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        assert tuple(found[i]) == (i, len(ids), len(own), zlib.crc32(np.array(own, "<u4").tobytes()))
        ids += own
    wanted = spark.createDataFrame([(p,) for p in (0, 17, len(ids) - 1, len(ids), -1)], "position bigint")
    assert {r["position"]: r["token"] for r in token_codes.read_tokens(spark, path, wanted).collect()} == {p: ids[p] for p in (0, 17, len(ids) - 1)}


def test_mix_meets_its_targets_and_repeats_itself(spark):
    rng = random.Random(4)
    docs = documents(spark, [" ".join("w" * rng.choice((1, 2, 40, 200))) for _ in range(900)] + ["", None])
    rows = mixing.copies(docs).collect()
    assert rows and {(r["doc_id"], r["copies"]) for r in rows} == {(r["doc_id"], r["copies"]) for r in mixing.copies(docs.repartition(7)).collect()}
    total = sum(r["size"] for r in rows)
    for turn, source in enumerate(("a", "b", None), 1):
        own = [r for r in rows if ("a", "b", None)[r["doc_id"] % 3] == source]
        assert own[0]["target"] == pytest.approx(total * turn / 6)
        assert abs(sum(r["size"] * r["copies"] for r in own) - own[0]["target"]) <= 0.02 * own[0]["target"]
    assert max(r["copies"] for r in rows) <= 3
    assert mixing.mix(docs).count() == sum(r["copies"] for r in rows)
    assert mixing.copies(docs.limit(0)).count() == 0


def test_targets_above_three_times_a_source_are_shared_again(spark):
    sizes = spark.createDataFrame([("a", 90, 1), ("b", 3, 1), ("c", 7, 1)], "source string, source_size bigint, documents bigint")
    assert {r["source"]: round(r["target"], 6) for r in mixing.source_targets(sizes).collect()} == {"a": 70, "b": 9, "c": 21}


def test_url_rules_and_verdicts(spark):
    rules = [("allow", "org", "/"), ("block", "bad.org", "/x/")]
    urls = ["http://A.bad.ORG/x/1?q#f", "https://bad.org/y", "ftp://notbad.org/x/", "http://org", "no scheme", "", None, "http://x.com/a?b=http://c.org/"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id bigint, url string, host string")
    found = {r["page_id"]: tuple(r)[1:5] for r in url_filter.judge(pages, rules).collect()}
    assert found[0] == ("a.bad.org", "/x/1", "bad.org/x/", "block")
    assert [found[i][2] for i in range(1, 8)] == ["org/", "org/", None, None, None, None, None]
    assert found[4][:2] == found[5][:2] == found[6][:2] == ("", "") and found[7][:2] == ("x.com", "/a")
    assert {f[3] for f in found.values()} <= {"allow", "block"}
    assert url_filter.judge(pages.where("page_id = 5"), rules).first()["verdict"] == "allow"  # no examples


def test_url_places_and_rules_equal_string_steps(spark):
    rng = random.Random(11)
    rules = [("allow", "org", "/"), ("block", "b.org", "/es/"), ("block", "b.org", "/en/1"), ("allow", "com", "/fr/"), ("block", "com", "/de/")]
    hosts, paths = ["a.org", "B.org", "x.b.org", "xb.org", "b.com", "org", "a.net"], ["", "/", "/es/", "/es/2", "/en/", "/en/12", "/fr/a", "/de/a/b", "/DE/"]
    urls = [rng.choice(["http://", "https://", "://", "x"]) + rng.choice(hosts) + rng.choice(paths) + rng.choice(["", "?a=/es/", "#://org/", "?"]) for _ in range(300)]
    found = {r["page_id"]: r for r in url_filter.judge(spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string"), rules).collect()}
    assert len(found) == len(urls)
    for i, url in enumerate(urls):
        rest = url.partition("://")[2]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host) :])[0]
        host = host.lower()
        fits = [(len(d + p), d + p, v) for v, d, p in rules if (host == d or host.endswith("." + d)) and path.startswith(p)]
        assert (found[i]["host"], found[i]["path"], found[i]["rule"]) == (host, path, max(fits)[1] if fits else None)
        assert not fits or found[i]["verdict"] == max(fits)[2]


def test_mix_meets_targets_shared_by_hand(spark):
    rng = random.Random(12)
    sizes = {"a": 500, "b": 40, None: 200, "ä": 90}
    rows = [(i, " ".join(["w"] * rng.randrange(0, 30)) or None, s, 7) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    found = mixing.copies(spark.createDataFrame(rows, "doc_id bigint, text string, source string, size int")).collect()
    assert len(found) == len(rows)
    words = {s: sum(len((t or "").split()) for _, t, x, _ in rows if x == s) for s in sizes}
    weights, target = {"a": 1, "b": 2, "ä": 3, None: 1}, {}
    while True:  # fill the sources by weight, those that are full leave
        free = [s for s in sizes if s not in target]
        share = (sum(words.values()) - sum(target.values())) / sum(weights[s] for s in free)
        full = [s for s in free if share * weights[s] > 3 * words[s]]
        target |= {s: 3 * words[s] for s in full}
        if not full:
            target |= {s: share * weights[s] for s in free}
            break
    for source in sizes:
        mine = [r for r in found if rows[r["doc_id"]][2] == source]
        assert {r["source_size"] for r in mine} == {words[source]}
        assert all(r["target"] == pytest.approx(target[source]) and r["copies"] <= 3 for r in mine)
        assert all(r["size"] == len((rows[r["doc_id"]][1] or "").split()) for r in mine)
        assert abs(sum(r["size"] * r["copies"] for r in mine) - target[source]) <= 30  # the longest document


def test_toxicity_takes_time_in_proportion_to_the_text():
    judge = toxicity.Lexicon().scorer()
    assert judge("trash can " * 100_000) < 0.5  # 1 MB of exception phrases
    assert judge("trash can " * 100_000 + "idiot") >= 0.5
    assert judge("trash can trash " * 5) >= 0.5


def test_exclamation_marks_end_words_or_stand_for_letters():
    assert toxicity.fold("bad! a$$ $o !!! x@y b!g").split() == ["bad", "ass", "so", "xay", "big"]


def test_toxicity_learns_short_and_long_words_whole(spark):
    rng = random.Random(7)
    filler = [f"interval{i}" for i in range(40)]  # share their beginning with the long toxic word
    rows = [(" ".join(rng.choices(filler, k=20)) + f" {('zib', 'intervalzorb')[i // 4 % 2]}!" * (i % 4 == 0), int(i % 4 == 0)) for i in range(400)]
    lexicon = toxicity.learn(spark.createDataFrame(rows, "text string, toxic int"))
    assert {"zib ", "intervalzorb "} <= set(lexicon.weights)
    judge = lexicon.scorer()
    assert all((judge(t) >= 0.5) == bool(label) for t, label in rows)


def test_toxicity_folds_spellings_and_spares_phrases(spark):
    judge = toxicity.Lexicon().scorer()
    toxic = ["You idiot", "you 1d10t!", "ｉｄｉｏｔ", "іdіоt", "id​iot", "such a MORON."]  # made-up insults
    assert all(judge(t) >= 0.5 for t in toxic)
    assert all(judge(t) < 0.5 for t in ("", "a calm text", "the trash can", "an idea"))
    docs = documents(spark, [*toxic, "fine", "", None])
    assert [r["doc_id"] for r in toxicity.drop_toxic(docs, toxicity.Lexicon()).collect()] == [6, 7, 8]
    assert toxicity.learn(docs.select("text", F.lit(1).alias("toxic"))) == toxicity.Lexicon()


def test_toxicity_learns_new_words(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    rows = [(" ".join(word() for _ in range(40)) + (" zorbling" if i % 8 == 0 else ""), int(i % 8 == 0)) for i in range(400)]
    lexicon = toxicity.learn(spark.createDataFrame(rows[:300], "text string, toxic int"))
    judge = lexicon.scorer()
    assert sum((judge(t) >= 0.5) == bool(label) for t, label in rows[300:]) >= 95


def test_main_text_leaves_out_furniture():
    page = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><a href=x>Menu</a></nav>
    <div class="cookie-notice">We use cookies</div><article><h1>News &amp; more</h1><p>First <b>bold
    text<p>Second&nbsp;one<br>goes on</p><aside>Side</aside><p>Ok.</p><form><input>Mail</form><script>var a="</p>";</script></article>
    <div id="comments"><p>A long reader comment that says a lot about the text.</p></div><footer>&copy; us</footer></body></html>"""
    assert html_text.main_text(page) == "News & more\n\nFirst bold text\n\nSecond one goes on\n\nOk."
    assert [html_text.main_text(t) for t in ("", "<p></p>", "plain  text", "<p>cut <b")] == ["", "", "plain text", "cut"]


def test_main_text_keeps_all_blocks_of_a_split_story():
    story = [f"Paragraph {i} of the story, which goes on for a good while and says a lot." for i in range(30)]
    ending = ["The story ends in a block of its own, with a last long paragraph.", "So it was.", "Then all slept.", "No one woke.", "The end.", "Bye."]
    block = lambda texts: "<div>" + "".join(f"<p>{t}</p>" for t in texts) + "</div>"
    menu = "<div>" + "".join(f"<span><a href=x>{t}</a></span><br><p>" for t in ("Home", "News", "Sport", "Shop", "Help")) + "</div>"
    assert html_text.main_text(f"<body>{menu}{block(story)}{block(ending)}</body>") == "\n\n".join(story + ending)


def test_text_ratio_decides_what_belongs_to_the_story(monkeypatch):
    menu = "<div>" + "".join(f"<p><a href=/{i}>Part {i}</a></p>" for i in range(12)) + "</div>"
    story = ["A long paragraph of the story. " * 9, "Short.", "And another long one. " * 12]
    page = f"<body>{menu}<article>{''.join(f'<p>{t}</p>' for t in story)}</article></body>"
    expected = "\n\n".join(t.strip() for t in story)
    assert html_text.main_text(page) == expected
    monkeypatch.setattr(html_text, "smooth", lambda values, sigma: np.ones(len(values)))
    assert html_text.main_text(page) != expected


@pytest.mark.parametrize("piece", ["<section>text ", "<div><p>word</section>", "<html><body>x", "<article>a</div>"])
def test_pages_of_open_elements_take_time_in_proportion(piece):
    assert html_text.main_text(piece * 50_000)  # minutes or hours if each element looked at all others


def test_pages_keep_their_rows(spark):
    pages = spark.createDataFrame([(1, "u", None), (1, "u", None), (2, None, "<p>é</p>")], "page_id bigint, url string, html string")
    assert sorted(map(tuple, html_text.extract(pages).collect()), key=str) == [(1, "u", "", 0), (1, "u", "", 0), (2, None, "é", 1)]


def test_language_model_counts_and_beats_single_words(spark):
    rng = random.Random(8)
    tongues = [[f"{p}{i}" for i in range(30)] for p in ("ab", "xy")]
    texts = [" ".join(rng.choices(tongues[i % 2], k=50)) for i in range(300)]
    model, counts = language_model.learn(documents(spark, texts[:250]))
    tried = [*texts[250:], "unheard words", "", None]
    rows = {r["doc_id"]: r for r in language_model.score(documents(spark, tried), model, counts).collect()}
    assert (model.tokens, model.types) == (250 * 51, 61)
    assert sum(rows[i]["score"] > rows[i]["base_score"] for i in range(50)) >= 48
    assert (rows[50]["n_tokens"], rows[50]["n_known"]) == (3, 1) and rows[51]["n_tokens"] == rows[52]["n_tokens"] == 1
    assert rows[51]["base_score"] == pytest.approx(math.log10(251 / (250 * 51 + 62)))
    units = np.arange(language_model.UNITS)
    chances = [math.exp(model.unit_log_probabilities(np.array([5, u]))[1]) for u in units]
    assert sum(chances) == pytest.approx(1, abs=1e-4)


def test_context_tells_words_of_one_unit_apart(spark):
    rng = random.Random(4)
    kinds = [("left", [f"a{i}end" for i in range(60)]), ("right", [f"b{i}end" for i in range(60)])]
    texts = [" ".join(f"{first} {rng.choice(then)}" for _ in range(25)) for first, then in kinds * 150]
    model, counts = language_model.learn(documents(spark, texts))
    shared = [next(w for w in then if model.units[model.frequent[w.encode()]] >= language_model.OWN_UNITS) for _, then in kinds]
    tried = [f"{first} {word}" for first in ("left", "right") for word in shared]
    found = {r["doc_id"]: r["score"] for r in language_model.score(documents(spark, tried), model, counts).collect()}
    assert found[0] + found[3] > found[1] + found[2] + math.log10(2)  # twice the odds
    places = np.flatnonzero(model.leaf_counts)
    units = np.concatenate([model.units, np.arange(language_model.UNITS)])[places]
    chances = [math.exp(model.log_probabilities(np.array([1, u]), np.array([1, p]))[1]) for u, p in zip(units, places, strict=True)]
    missing = set(range(language_model.UNITS)) - set(units.tolist())
    chances += [math.exp(model.unit_log_probabilities(np.array([1, u]), model.before(np.array([1, u])) + [[0], [1]] * model.own_context[1])[1]) for u in missing]
    assert sum(chances) == pytest.approx(1, abs=1e-4)


def test_language_of_texts_and_hosts(spark):
    english, german = "the thing that was with this other one", "der ding das war mit diesem anderen nicht"
    profiles = language_id.learn(spark.createDataFrame([(english, "en"), (german, "de"), (None, "fr"), ("x", None)], "text string, lang string"))
    rows = [(i, t, d, h) for i, (t, d, h) in enumerate([(english, "en", "a.com"), (german, "de-AT", "b.de")] * 10 + [("", None, "b.de"), (None, "en", None)])]
    found = language_id.identify(spark.createDataFrame(rows, "id bigint, text string, declared string, host string"), profiles, ["id"])
    langs = {r["id"]: r["lang"] for r in found.collect()}
    assert langs == {**{i: ("en", "de")[i % 2] for i in range(20)}, 20: "de", 21: "en"}


def test_languages_of_odd_rows(spark):
    profiles = language_id.learn(spark.createDataFrame([("the thing that was", "en"), ("der ding das war", "de")] * 5, "text string, lang string"))
    rows = [(1, "the thing", None, None, "clash")] * 2 + [(2, "das war " * 50_000, None, None, "clash"), (None, None, None, None, None)]
    table = spark.createDataFrame(rows, "id bigint, text string, declared string, host string, lang string")
    found = language_id.identify(table, profiles, ["id"])
    assert sorted((r["id"] or 0, r["lang"]) for r in found.where("id is not null").collect()) == [(1, "en"), (1, "en"), (2, "de")]
    assert found.count() == 4 and language_id.identify(table.limit(0), profiles, ["id"]).count() == 0
