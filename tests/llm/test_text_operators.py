"""Corpus operators against plain Python versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from shelfwise.llm import (chunk_dedup, decontamination, html_text, line_templates, personal_data, quality_model, quality_rules,
                           shuffling)

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int) -> str:
    """Made-up prose without repeats."""
    return " ".join(hashlib.md5(f"{seed}:{i}".encode()).hexdigest()[:3 + i % 5].translate(str.maketrans("0123456789", "ghijklmnop"))
                    for i in range(words))


def table(spark, texts, **columns):
    docs = spark.createDataFrame([(i, t, "en", "a", len(t or "")) for i, t in enumerate(texts)], DOCS)
    return docs.withColumns({name: F.lit(value) for name, value in columns.items()})


ODD = [None, "", " \n\t", "one", "Same line here, twice.\nSame line here, twice.", "x " * 40, "a b c d e a b c d e", "é ß # | 1.2.3.4"]


# ---------------------------------------------------------------- web pages

def test_page_text_leaves_furniture_out(spark):
    html = ("<html><head><title>T</title><style>p{}</style></head><body><nav><a href='/'>Home</a></nav><article><h1>Tea &amp; toast</h1>"
            "<p>First\n  <b>bold</b> line.<p>Second.<div class='comments'><p>I liked it very much indeed, thanks.</p></div></article>"
            "<footer>All rights reserved</footer><script>var a = '<p>no</p>'</script>")
    rows = spark.createDataFrame([(1, html), (2, None), (3, ""), (4, "<p>Cut &amp; dr")], "page_id int, html string")
    got = dict(html_text.with_main_text(rows).select("page_id", "text").collect())
    assert got == {1: "Tea & toast\n\nFirst bold line.\n\nSecond.", 2: "", 3: "", 4: "Cut & dr"}


def test_tree_fits_its_labelled_pages():
    tree = html_text.fit_tree()
    for html, main in html_text.EXAMPLES:
        assert html_text.main_text(html, tree).split("\n\n") == main


# ---------------------------------------------------------------- quality

def test_quality_model_learns_structure(spark):
    texts = [prose(i, 60) if i % 2 else "BUY NOW!! " * (10 + i % 7) for i in range(120)]
    docs = table(spark, texts)
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    scored = quality_model.with_quality_score(docs, quality_model.fit_quality(docs, labels)).where(
        quality_model.is_held_out(F.col("doc_id"))).collect()
    assert len(scored) > 10
    assert all((r["score"] >= quality_model.KEPT_FROM) == bool(r["doc_id"] % 2) for r in scored)


def test_quality_model_without_labels_keeps_odd_rows(spark):
    docs = table(spark, ODD)
    machine = quality_model.fit_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert [r["score"] for r in quality_model.with_quality_score(docs, machine).collect()] == pytest.approx([0.5] * len(ODD), abs=0.01)


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    repeated = {k for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for k in range(i, i + 5)}
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\r\x0b\x0c")]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_rule_counts_match_plain_python(spark):
    docs = table(spark, [*ODD, prose(1, 30) + " " + prose(1, 12)])
    got = quality_rules.apply_rules(docs, spark.createDataFrame([], "doc_id long, quality int")).collect()
    texts = dict(docs.select("doc_id", "text").collect())
    assert {r["doc_id"]: tuple(r[c] for c in quality_rules.COUNTS) for r in got} == {i: plain_counts(t) for i, t in texts.items()}
    assert all(r["kept"] == (not r["base_failed"]) for r in got)


@pytest.mark.parametrize("n,share,error", [(10, 0.1, 0.05), (500, 0.01, 0.05), (2000, 0.02, 0.001)])
def test_allowed_rejections_is_the_exact_binomial_bound(spark, n, share, error):
    total, term, expected = 0.0, (1 - share) ** n, -1
    for k in range(n + 1):
        total += term
        if total > error:
            break
        expected, term = k, term * (n - k) / (k + 1) * share / (1 - share)
    got = spark.range(1).select(quality_rules.allowed_rejections(F.lit(n), F.lit(share), F.lit(error))).first()[0]
    assert got == expected


def test_cutoffs_need_enough_labels(spark):
    def broken(copies):
        docs = table(spark, [prose(i, 30) if i % 4 else prose(i, 30).replace(" ", "# ") for i in range(copies)])
        labels = docs.select("doc_id", F.when(F.col("doc_id") % 4 == 0, 0).otherwise(1).alias("quality"))
        rows = quality_rules.apply_rules(docs, labels, false_rejections=0.05).collect()
        return {r["doc_id"] % 4 == 0 for r in rows if r["broken"]}, sum(bool(r["broken"]) for r in rows)

    assert broken(40) == (set(), 0)
    assert broken(400) == ({True}, 100)


def test_strata_with_few_labels_take_the_pooled_cutoffs(spark):
    docs = table(spark, [prose(i, 30) if i % 4 else prose(i, 30).replace(" ", "# ") for i in range(440)])
    docs = docs.withColumn("lang", F.when(F.col("doc_id") < 400, "en").when(F.col("doc_id") < 420, "de"))  # the last have none
    labels = docs.where("doc_id < 420").select("doc_id", F.when(F.col("doc_id") % 4 == 0, 0).otherwise(1).alias("quality"))
    rows = quality_rules.apply_rules(docs, labels, false_rejections=0.05).collect()
    assert {r["doc_id"] for r in rows if r["broken"]} == set(range(0, 440, 4))


# ---------------------------------------------------------------- lines and passages

def test_recurring_template_lines_are_dropped(spark):
    footer = "Posted by user{} in the travel forum of this site"
    texts = [f"{prose(i, 20)}\n{footer.format(i)}\n{prose(i + 1000, 20)}" for i in range(12)]
    copies = ["\n".join(prose(k, 15) for k in range(500, 504))] * 12
    rows = table(spark, [*texts, *copies, *ODD], dropped_lines=7)
    got = {r["doc_id"]: (r["text"], r["dropped_lines"]) for r in line_templates.drop_template_lines(rows).collect()}
    for i in range(12):
        assert got[i] == (f"{prose(i, 20)}\n{prose(i + 1000, 20)}", 1)
    assert all(got[12 + i] == (copies[0], 0) for i in range(12))
    assert [got[24 + i][0] for i in range(len(ODD))] == ODD


def test_only_copies_keep_their_recurring_lines(spark):
    notices = [prose(600 + k, 12) for k in range(8)]
    mixed = ["\n".join([prose(i, 5), *some]) for i, some in enumerate([*combinations(notices, 5)][::2])][:24]  # mostly notices
    copies = ["\n".join(prose(k, 15) for k in range(500, 504))] * 12
    got = {r["doc_id"]: r["text"] for r in line_templates.drop_template_lines(table(spark, [*mixed, *copies])).collect()}
    assert [got[i] for i in range(36)] == [*(prose(i, 5) for i in range(24)), *copies]


def test_repeated_passage_stays_in_the_first_document_only(spark):
    passage = prose(77, 80)
    texts = [f"{prose(1, 40)} {passage} {prose(2, 40)}", f"{prose(3, 11)} {passage} {prose(4, 5)}", prose(5, 90), *ODD]
    got = {r["doc_id"]: r for r in chunk_dedup.drop_repeated_passages(table(spark, texts)).collect()}
    middle = passage[120:300]
    assert got[0]["text"] == texts[0] and got[2]["text"] == texts[2]
    assert middle not in got[1]["text"] and got[1]["text"].startswith(prose(3, 11)) and got[1]["text"].endswith(prose(4, 5))
    assert [got[3 + i]["text"] for i in range(len(ODD))] == ODD


def test_repeated_passages_go_whole_with_their_ends(spark):
    passages = [prose(1000 + i, 51) for i in range(40)]
    first = [f"{prose(i, 30)} é{p}é {prose(i + 100, 30)}" for i, p in enumerate(passages)]
    later = [f"{prose(i + 200, 30)} è{p}è {prose(i + 300, 30)}" for i, p in enumerate(passages)]
    got = {r["doc_id"]: r["text"] for r in chunk_dedup.drop_repeated_passages(table(spark, first + later)).collect()}
    assert [got[i] for i in range(40)] == first
    assert [got[40 + i] for i in range(40)] == [t.replace(p, "") for t, p in zip(later, passages)]


def test_chunks_cover_the_text_and_resist_insertions():
    data = prose(9, 900).encode()
    ends = chunk_dedup.cut_points(data)
    assert ends == sorted(set(ends)) and ends[-1] == len(data)
    moved = {e - 7 for e in chunk_dedup.cut_points(b"1234567" + data)}
    assert len(moved & set(ends)) > 0.9 * len(ends)
    assert chunk_dedup.cut_points("é".encode() * 9000)[-1] == 18000 and chunk_dedup.cut_points(b"") == []


# ---------------------------------------------------------------- benchmark passages

def plain_overlap(texts, items):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = defaultdict(set)
    for item, text in items:
        own = words(text)
        size = min(13, len(own))
        for i in range(len(own) - size + 1 if size else 0):
            windows[tuple(own[i:i + size])].add(str(item))
    for text in texts:
        own, hit, found = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(own) - size + 1):
                if items_here := windows.get(tuple(own[i:i + size])):
                    hit.update(range(i, i + size))
                    found |= items_here
        yield len(own), len(hit), sorted(found)


def test_overlap_matches_plain_python(spark):
    items = [(1, prose(1, 30)), (2, prose(2, 13)), (10, "Short item."), (11, None), (12, "..."), (13, "the " * 20)]
    texts = [prose(1, 30).upper(), prose(3, 9) + " " + prose(2, 13) + ", " + prose(4, 3), " ".join(prose(1, 30).split()[5:17]),
             " ".join(prose(1, 30).split()[5:18]), "a short-item b", "the " * 50, *ODD]
    got = decontamination.contamination(table(spark, texts, item_id=5), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert [(r["n_words"], r["n_hit"], r["items"]) for r in sorted(got)] == list(plain_overlap(texts, items))


def test_overlap_without_benchmark(spark):
    got = decontamination.contamination(table(spark, ODD), spark.createDataFrame([], "item_id long, text string")).collect()
    assert len(got) == len(ODD) and not any(r["n_hit"] or r["items"] for r in got)


# ---------------------------------------------------------------- personal data

def test_personal_data(spark):
    # made-up addresses, numbers and a made-up secret
    texts = ["mail é a.b@c.de, or x@y.z_q@r.s", "host 10.0.0.255 and 10.0.0.256", "card 4111 1111 1111 1111 or 4111 1111 1111 1112",
             "call +1 (017) 555-7713", "iban DE89 3704 0044 0532 0130 00", "DE88 3704 0044 0532 0130 00",
             'token = "04dbebab91ab85687d33eeaaf9ac699e"', "commit 04dbebab91ab85687d33eeaaf9ac699e", None, ""]
    got = [[(s["kind"], s["start"], s["end"]) for s in r["found"]]
           for r in personal_data.personal_data(table(spark, texts)).orderBy("doc_id").collect()]
    assert got == [[("email", 7, 15), ("email", 20, 25), ("email", 25, 31)], [("ip", 5, 15)], [("card", 5, 24)], [("phone", 5, 22)],
                   [("account", 5, 32)], [], [("secret", 9, 41)], [], [], []]


# ---------------------------------------------------------------- shards

def test_shuffle_fills_shards_evenly(spark):
    docs = spark.range(0, 1001, 1, 5).select((F.col("id") % 700).alias("doc_id"), F.lit(9).alias("size"), F.lit(1).alias("shard"))
    got = shuffling.shuffled(docs, 7, bucket_bytes=500).collect()
    slots = defaultdict(list)
    for row in got:
        slots[row["shard"]].append(row["slot"])
    assert sorted(map(len, slots.values())) == [143] * 7
    assert all(sorted(s) == list(range(143)) for s in slots.values())
    assert Counter(r["doc_id"] for r in got) == Counter(i % 700 for i in range(1001))
    assert shuffling.shuffled(docs.limit(0), 7).count() == 0
