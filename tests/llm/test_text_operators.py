"""Each operator against a plain version of it, on small rows with odd ones among them.

All texts, addresses and numbers here are made up for the tests.
"""

import itertools
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from eventlane.llm import bpe, decontaminate, language, main_text, ngram_join, pii, quality, repeats, sharding, sketch, url_filter

WORD = re.compile(r"[^ \t-\r]+")
ODD = [None, "", " \n\t", "one", "a b c d", "x" * 5000, "a " * 200, "é ß 日本 😀 don't\r\n\n 12,5"]


def prose(seed: int, size: int) -> str:
    return " ".join(f"w{n}" for n in np.random.default_rng(seed).integers(0, 10**6, size))


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, row_id string")


def test_tokens_equal_the_reference_encoder_and_decode_back(spark):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    known = tiktoken.Encoding("plain", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [*ODD, "<|endoftext|> " + prose(1, 50), "ab" * 300, " " * 90 + "x"]
    for row in bpe.with_tokens(frame(spark, texts), ranks).collect():
        text = texts[row.doc_id] or ""
        assert row.token_ids == known.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_every_repeated_window_is_removed(spark):
    shared = prose(2, 60)
    texts = [*ODD, f"{prose(3, 40)} {shared}", f"{shared} {prose(4, 40)}", prose(5, 34), prose(5, 34), prose(6, 90), prose(6, 90), f"{shared} x {shared}"]
    words = [WORD.findall(t or "") for t in texts]
    seen = Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    for row in repeats.remove_repeats(frame(spark, texts)).collect():
        own = words[row.doc_id]
        gone = {i + k for i in range(len(own) - 34) if seen[tuple(own[i : i + 35])] > 1 for k in range(35)}
        assert row.kept == " ".join(w for i, w in enumerate(own) if i not in gone)
        assert (row.n_words, row.n_removed) == (len(own), len(gone))


def test_similar_groups_equal_brute_force(spark):
    base = WORD.findall(prose(7, 120))
    near = [" ".join(base[:k] + [f"new{k}"] + base[k + 1 :]) for k in range(5, 115, 9)]
    texts = [*ODD, *near, near[0].upper(), prose(8, 120), " ".join(base[:60]) + " " + prose(9, 60)]
    sets = []
    for text in texts:
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    label[a] = label[b] = min(label[a], label[b])
    for row in ngram_join.similar_groups(frame(spark, texts)).collect():
        assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), label[row.doc_id])


def test_blocks_of_a_tile_find_every_link(spark, monkeypatch):
    """Many texts share passages without being similar; some are."""
    monkeypatch.setattr(ngram_join, "BLOCK_MEMBERS", 7)
    monkeypatch.setattr(ngram_join, "ROUNDS", 0)
    common = prose(20, 30)
    texts = [f"{common} {prose(100 + n, 20)}" for n in range(60)]
    texts += [t.rsplit(" ", 1)[0] + " other" for t in texts[::7]]
    found = {r.doc_id: r.component_id for r in ngram_join.similar_groups(frame(spark, texts)).collect()}
    assert found == {n: n for n in range(60)} | {60 + n: 7 * n for n in range(9)}


def test_one_row_of_each_group_stays_and_ids_may_repeat(spark):
    a, b = prose(21, 60), prose(22, 60)
    rows = [(3, a), (5, a), (5, b), (None, prose(23, 60)), (None, prose(24, 60)), (7, None), (8, ""), (9, b), (9, b)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted(map(tuple, ngram_join.keep_one_of_each(df).collect()), key=repr)
    assert kept == sorted([rows[0], *rows[2:7]], key=repr)


def test_leaks_are_found_with_other_names_and_numbers(spark):
    item = "Yesterday the baker Tom sold 12 small loaves to Ann before noon and then gave Tom another 3 loaves"
    changed = item.replace("Tom", "Max").replace("Ann", "Eve").replace("12", "40").replace("3", "7")
    mixed = changed.replace("then gave Max", "then gave Joe")
    docs = [*ODD, f"{prose(1, 30)}. {item}. {prose(2, 30)}", f"{prose(3, 30)}. {changed}", prose(4, 80), mixed]
    items = spark.createDataFrame([(5, item), (6, "too short"), (7, None)], "item_id long, text string")
    found = decontaminate.find_leaks(frame(spark, docs), items).collect()
    leaked = {(r.doc_id, r.item_id) for r in found}
    assert {(8, 5), (9, 5)} <= leaked <= {(8, 5), (9, 5), (11, 5)}
    assert decontaminate.find_leaks(frame(spark, docs), items.limit(0)).isEmpty()


def test_an_exact_leak_is_found_beside_variants_of_the_item(spark):
    item = "Yesterday the baker Tom sold 12 small loaves to Ann before noon and then gave Tom another 3 loaves"
    changed = item.replace("Tom", "Max").replace("Ann", "Eve").replace("12", "40").replace("3", "7")
    again = item.replace("Tom", "Kim").replace("Ann", "Lea").replace("12", "51").replace("3", "9")
    docs = [f"{changed}. {item}. {again}", f"{changed}. {item.replace('small', 'small brown')}. {again}"]
    items = spark.createDataFrame([(5, item)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(frame(spark, docs), items).collect()} == {(0, 5), (1, 5)}


def test_short_and_unspaced_items_are_found_as_exact_copies(spark):
    asked = ["Who wrote Hamlet?", "Compute 12 + 15 * 3 - 4", "水的沸点是多少度?", "hamlet"]
    docs = [*ODD, f"{prose(1, 30)} who wrote Hamlet? {prose(2, 9)}", "x: compute 12 + 15 * 3 - 4 = ?", "请问水的沸点是多少度?谢谢", "Compute 12 + 15 * 3 + 4", "Hamlet"]
    items = spark.createDataFrame(list(enumerate(asked)), "item_id long, text string")
    found = {(r.doc_id - len(ODD), r.item_id) for r in decontaminate.find_leaks(frame(spark, docs), items).collect()}
    assert found == {(0, 0), (1, 1), (2, 2), (4, 3)}


def test_longest_url_rule_wins(spark):
    rules = [*url_filter.host_rule("net", "/", "block"), *url_filter.host_rule("a.net", "/en/", "allow"), url_filter.Glob("*.bad-*/**", "block")]
    urls = {
        "http://A.net/en/x?y": ("a.net", "/en/x", "a.net/en/", "allow"),
        "http://b.a.net/de/": ("b.a.net", "/de/", "net/", "block"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://xnet/": ("xnet", "/", None, "allow"),
        "http://c.org/q.net/": ("c.org", "/q.net/", None, "allow"),
        "http://bad-one.org/": ("bad-one.org", "/", None, "block"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    df = spark.createDataFrame([(u, "clash") for u in urls], "url string, rule string")
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(df, rules).collect()} == urls


def test_a_new_shard_takes_rows_only_for_itself(spark):
    df = spark.range(3000).withColumnRenamed("id", "key")
    rows = sharding.assign_shards(df, "key", 7).withColumn("grown", sharding.shard_of(df.key, 8)).collect()
    assert all(r.grown in (r.shard, 7) for r in rows)
    assert 200 < sum(r.grown == 7 for r in rows) < 600
    for shard in range(7):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_languages_are_told_apart_on_held_out_texts(spark):
    rng = np.random.default_rng(3)
    parts = {"aa": ["ka", "ri", "mo", "tu"], "bb": ["sch", "ein", "ung", "öl"]}
    texts = [(lang, " ".join("".join(rng.choice(p, 3)) for _ in range(20))) for lang, p in parts.items() for _ in range(60)]
    df = spark.createDataFrame(texts, "lang string, text string")
    model = language.learn_languages(df.limit(40).union(df.where("lang = 'bb'").limit(40)))
    odd = spark.createDataFrame([("und", t) for t in (None, "", "12 !")], "lang string, text string")
    assert language.detect_language(df.union(odd), model).where("lang != lang_pred").isEmpty()
    assert [r.lang_pred for r in language.detect_language(odd, language.learn_languages(df.limit(0))).collect()] == ["und"] * 3


def test_main_text_leaves_out_page_furniture(spark):
    page = (
        "<html><head><title>T</title><script>x='</p>'</script></head><body><nav><a>menu</a></nav><div class='ad'>buy</div>"
        "<div class=post><h1>Head {n}</h1><p>One <b>two</b>\n three &amp; four<p>Last {n} words of a longer text</div><div class='comments'>me too</div><footer>end</footer>"
    )
    rows = [(n, "http://h.org/", page.replace("{n}", str(n))) for n in range(4)] + [(9, None, None), (10, "http://x.org/", "<p>alone")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in main_text.extract_text(pages, main_text.deduce_templates(pages)).collect()}
    assert found[2] == "Head 2\n\nOne two three & four\n\nLast 2 words of a longer text"
    assert (found[9], found[10]) == ("", "alone")


def main_texts(spark, page, count=6):
    rows = [(n, "http://h.org/", page.replace("{n}", str(n))) for n in range(count)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    return [r.text for r in main_text.extract_text(pages, main_text.deduce_templates(pages)).orderBy("page_id").collect()]


def test_text_on_every_page_is_no_main_text_whatever_its_element(spark):
    page = "<body><div>Home <a>About</a></div><div><p>Story {n}<p>It goes on {n}</div><div class=x>All rights reserved</div>"
    assert main_texts(spark, page)[3] == "Story 3\n\nIt goes on 3"
    assert main_texts(spark, page.replace("{n}", "7"))[3].startswith("Home About\n\nStory 7")  # copies of one page show no template


def test_all_varying_text_outside_furniture_is_main_text(spark):
    long = "words of a long article " * 20
    assert main_texts(spark, f"<body><h1>Head {{n}}</h1><div class=content>{long}{{n}}</div>")[2].startswith("Head 2\n\nwords")
    teaser = f"<main><div><p>{long}{{n}}</div><article>Teaser {{n}}</article></main>"
    assert main_texts(spark, teaser)[2] == f"{long}2\n\nTeaser 2"


@pytest.mark.parametrize("tag", ["body class='single has-sidebar'", "div class='content no-comments'", "main class=widget-area"])
def test_a_class_name_does_not_hide_most_of_the_text(spark, tag):
    page = f"<{tag}><p>A longer article {{n}}<div class=comments>me {{n}}</div></{tag.split()[0]}>"
    assert main_texts(spark, page)[4] == main_texts(spark, page, 1)[0].replace("0", "4") == "A longer article 4"


def test_every_text_of_a_large_batch_keeps_its_own_row():
    texts = [None, prose(1, 60_000), "", prose(2, 10), prose(3, 60_000), prose(4, 10)]
    batch = pa.RecordBatch.from_pydict({"id": [*range(6)], "text": pa.array(texts, pa.string())})
    for bits, kept in ((255, [None, texts[1], None, *texts[3:]]), (0, [None] * 6)):
        parts = [*ngram_join._profile(iter([batch]), 5, 80, np.full((2, sketch.CELLS // 8), bits, np.uint8))]
        assert len(parts) > 1
        assert pa.Table.from_batches(parts).select(["id", "text"]).to_pydict() == {"id": [*range(6)], "text": kept}


def test_parts_of_the_sketch_come_back_as_they_were():
    rng = np.random.default_rng(5)
    cell = np.unique(rng.integers(0, sketch.BLOCK, 5000, dtype=np.uint32))
    counts = rng.integers(1, 4000, len(cell))
    found = sketch._unpack(pa.py_buffer(sketch._pack(cell + np.uint32(3 * sketch.BLOCK), counts)))
    assert (found[0] == cell).all() and (found[1] == counts).all()


def test_text_that_articles_share_stays(spark):
    page = "<body><{tag}><h1>Weekly report</h1><p>Issue {n}</p><p>Contact the desk.</p></{tag}>"
    for tag, count in (("div", 2), ("article", 2), ("article", 30)):
        assert main_texts(spark, page.replace("{tag}", tag), count)[1] == "Weekly report\n\nIssue 1\n\nContact the desk."


def test_a_template_of_plain_elements_leaves_only_the_article(spark):
    page = "<body><div>Home</div><div>About us</div><div><p>Story {n}<p>About us<p>It ends {n}</div><div>We use cookies</div><div>All rights reserved</div>"
    assert main_texts(spark, page, 30)[3] == "Story 3\n\nAbout us\n\nIt ends 3"


@pytest.mark.parametrize("ranks", [[], [0], [0, 1, 2], [2, 0, 1], [1, 1, 0, 3, 2, 2], [3, 2, 1, 0]])
def test_members_of_a_class_count_where_they_keep_their_order(ranks):
    run = main_text._in_order([(rank, i) for i, rank in enumerate(ranks)])[::-1]
    subsets = (c for n in range(len(ranks) + 1) for c in itertools.combinations(range(len(ranks)), n))
    longest = max((c for c in subsets if [ranks[i] for i in c] == sorted(ranks[i] for i in c)), key=len)
    assert run == sorted(run) and len(run) == len(longest) and [ranks[i] for i in run] == sorted(ranks[i] for i in run)


def test_quality_learns_which_texts_are_bad(spark):
    good = [prose(n, 120) for n in range(60)]
    bad = [" ".join(w + "###" for w in prose(n, 120).split()) for n in range(6)] + ["same old line\n" * 40] * 3
    df = quality.with_metrics(frame(spark, [*good, *bad, *ODD]))
    scored = {r.doc_id: r.quality for r in quality.score_quality(df, quality.default_rules(df.metrics)).collect()}
    assert min(scored[i] for i in range(60)) > 0.5 > max(scored[i] for i in range(60, 69))


def test_quality_overrules_a_rule_that_the_others_contradict():
    rng = np.random.default_rng(3)
    is_good = rng.random(4000) < 0.8
    right = rng.random((4000, 5)) < [0.95, 0.9, 0.92, 0.9, 0.5]  # the last rule is a coin toss
    votes = np.where(is_good[:, None] == right, 1, -1)
    patterns, at, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    good = quality.fit_votes(patterns, counts.astype(float))
    assert ((good[at] >= 0.5) == is_good).mean() > 0.96
    alone = (patterns == [1, 1, 1, 1, -1]).all(axis=1)
    assert good[alone] > 0.9


@pytest.mark.parametrize(
    "text, kinds",
    [
        ("mail a.b@c.example.org, then x@y", ["email"]),
        ("at 10.0.0.255 or 10.0.0.256", ["ip"]),
        ("card 4111 1111 1111 1111 not 4111 1111 1111 1112x", ["card"]),
        ("card 4111 1111 1111 1111.", ["card"]),
        ("call +1 (555) 555-0199 now", ["phone"]),
        (f"at 10.{'0' * 5000}1.0.7", ["ip"]),
        (f"at 10.{'1' * 5000}.0.7", []),
        ("", []),
    ],
)
def test_patterns_for_personal_data(text, kinds):
    found = [pii.KINDS[k] for _, k, _ in pii.base_spans(text)]
    assert found == kinds


def test_a_number_without_its_prefix_is_found_through_the_full_one(spark):
    text = "call +1 (555) 555-0199 today. Later again: (555) 555-0199. Order 7654321 is other."
    df = frame(spark, [text, *ODD])
    found = df.select("text", pii.find_personal_data(df.text, pii.learn_field(df)).alias("f")).collect()[0].f
    assert len(found.base) == 1 and [text[s.start : s.end] for s in found.spans][1] == "(555) 555-0199" and len(found.spans) == 2


def test_a_number_is_found_with_or_without_other_finds_in_its_text(spark):
    number = "1 (555) 555-0199"
    known = [f"call +1 (555) 555-0{n} now" for n in range(100, 160)]
    df = frame(spark, [f"call {number} now", f"call {number} now or mail a.b@c.example.org", *known])
    found = df.select("doc_id", pii.find_personal_data(df.text, pii.learn_field(df)).alias("f")).orderBy("doc_id").collect()
    assert [[s.kind for s in r.f.spans] for r in found[:2]] == [["phone"], ["phone", "email"]]


def test_rare_shapes_of_numbers_are_learned_from_large_tables(spark):
    rare = [f"order {'7' * n}" for n in range(7, 19)]
    texts = spark.range(100_000).selectExpr("concat('text ', id) AS text").union(spark.createDataFrame([(t,) for t in rare], "text string"))
    assert len(pii.learn_field(texts).shapes) == len(rare)
