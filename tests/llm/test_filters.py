"""Near duplicates, benchmark overlap, quality rules and licenses against plain definitions."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import functions as F

from axlerate.llm import components as components_module
from axlerate.llm import decontamination, license_scan, line_quality, worker_cache
from axlerate.llm import near_duplicates as near
from axlerate.llm.components import add_links, connected_components
from axlerate.llm.near_duplicates import near_duplicates
from axlerate.llm.shingles import shingle_sets
from axlerate.sinks.files import stage_table


def variants(seed: int, groups: int, each: int, edits: int, length: int = 60) -> list[str]:
    """Made-up texts: in each group copies of one text, with some words replaced."""
    rng = random.Random(seed)
    out = []
    for _ in range(groups):
        words = [f"w{rng.randrange(500)}" for _ in range(length)]
        for _ in range(each):
            copy = list(words)
            for _ in range(rng.randrange(edits + 1)):
                copy[rng.randrange(length)] = f"v{rng.randrange(500)}"
            out.append(" ".join(copy))
    return out


def components(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    """Every document's set size and component, from all pairs."""
    sets = {}
    for doc, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    label = {d: d for d in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            common = len(sets[a] & sets[b])
            if b < a and common and 100 * common >= 75 * len(sets[a] | sets[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {d: new if c == old else c for d, c in label.items()}
    return {d: (len(sets[d]), label[d]) for d in texts}


def test_near_duplicates_equal_all_pairs(spark, odd_docs):
    made = variants(1, groups=12, each=12, edits=3) + variants(2, groups=20, each=3, edits=1, length=9)
    docs = odd_docs.select("doc_id", "text").unionByName(spark.createDataFrame(list(enumerate(made, 100)), "doc_id long, text string"))
    rows = near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == components({r.doc_id: r.text for r in docs.collect()})


def test_copies_behind_stragglers_are_compared(spark, monkeypatch):
    monkeypatch.setattr(near, "_bands", lambda sketches: sketches.select(F.lit(0).cast("long").alias("bucket"), "doc_id"))
    made = variants(5, groups=8, each=1, edits=0) + variants(6, groups=1, each=8, edits=1)
    rows = near_duplicates(spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == components(dict(enumerate(made)))
    assert len({r.component_id for r in rows}) == 9


def test_a_large_group_with_stragglers_equals_all_pairs(spark):
    """Copies of one text with few to many changed words, some changes shared, some texts cut short."""
    rng = random.Random(11)
    base, others = [f"w{k}" for k in range(120)], [f"v{k}" for k in range(12)]
    texts = []
    for k in range(400):
        words = list(base)
        for place in rng.sample(range(120), rng.choice([0, 1, 2, 4, 6, 9])):
            words[place] = rng.choice(others) if k % 3 else f"own{k}"
        texts.append(" ".join(words[: rng.choice([120, 120, 120, 80])]))
    rows = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in rows}
    assert found == components(dict(enumerate(texts)))
    assert 10 < len({c for _, c in found.values()}) < 390


def test_links_added_later_give_the_same_components(spark):
    rng = random.Random(5)
    links = [(rng.randrange(200), rng.randrange(200)) for _ in range(150)]
    frame = lambda rows: spark.createDataFrame(rows, "a long, b long")
    labels = connected_components(frame(links[:60]))
    for part in (links[60:100], links[:10], [], links[100:]):
        labels = add_links(labels, frame(part))
    assert sorted(labels.collect()) == sorted(connected_components(frame(links)).collect())


def test_links_are_written_in_few_files_and_no_more_rounds_than_needed(spark, monkeypatch):
    written = []
    monkeypatch.setattr(components_module, "stage_table", lambda df, name: written.append(stage_table(df, name)) or written[-1])
    many = {"spark.sql.shuffle.partitions": "80", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in many}
    links = spark.range(1, 2000).select(F.col("id").alias("a"), (F.col("id") % 7).alias("b")).where("a > 6")
    try:
        for k, v in many.items():
            spark.conf.set(k, v)
        labels = connected_components(links)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert {tuple(r) for r in labels.collect()} == {(k, k % 7) for k in range(7, 2000)}
    assert len(written) == 1 and len(written[0].inputFiles()) <= components_module.FILES


def test_near_duplicates_of_nothing_and_without_ids(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    row = near_duplicates(spark.createDataFrame([(None, "some text")], "doc_id long, text string")).first()
    assert (row.n_shingles, row.component_id) == (1, None)


def test_shingling_many_texts_takes_little_memory():
    texts = pa.array([f"{k} some words of a text " * 80 for k in range(4000)])
    tracemalloc.start()
    try:
        n = sum(1 for values in shingle_sets(texts) if len(values))
        assert n == len(texts) and tracemalloc.get_traced_memory()[1] < 100_000_000
    finally:
        tracemalloc.stop()


def test_sketching_drops_what_an_earlier_operator_kept():
    worker_cache.keep("vocabulary", dict)
    batch = pa.RecordBatch.from_arrays([pa.array([1]), pa.array(["a text"])], ["doc_id", "text"])
    assert [b.num_rows for b in near._sketch_rows(iter([batch]))] == [1]
    made = []
    worker_cache.keep("vocabulary", lambda: made.append("again"))
    assert made == ["again"]


def test_overlaps_equal_a_search_for_every_window(spark, odd_docs):
    rng = random.Random(3)
    items = [(k, " ".join(rng.choices("abcd", k=rng.randrange(1, 30)))) for k in range(12)] + [(50, None), (None, "a b"), (51, "..."), (0, "d d a")]
    texts = [" ".join(rng.choices("abcdx", weights=[5, 5, 5, 5, 1], k=rng.randrange(80))) + " " + rng.choice(items[:12])[1] for _ in range(60)]
    docs = odd_docs.select("doc_id", "text", "overlap").unionByName(spark.createDataFrame([(100 + k, t, "") for k, t in enumerate(texts)], "doc_id long, text string, overlap string"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = defaultdict(set)
    for item, text in items:
        words = decontamination.words_of(text)
        for k in range(max(1, len(words) - 12)) if words and item is not None else ():
            windows[tuple(words[k : k + 13])].add(str(item))
    for block_bytes in (1_000_000, 150):
        for row in decontamination.mark_overlaps(docs, benchmark, block_bytes=block_bytes).collect():
            words, hit, found = decontamination.words_of(row.text), set(), set()
            for window, of in windows.items():
                for k in range(len(words) - len(window) + 1):
                    if tuple(words[k : k + len(window)]) == window:
                        hit |= set(range(k, k + len(window)))
                        found |= of
            assert (row.overlap.n_words, row.overlap.n_hit, row.overlap["items"]) == (len(words), len(hit), sorted(found))


def test_spans_are_cut_out(spark):
    docs = spark.createDataFrame([(1, "Keep this, é ONE two; three (and) this.")], "doc_id long, text string")
    marked = decontamination.mark_overlaps(docs, spark.createDataFrame([(1, "one two three")], "item_id long, text string"))
    assert marked.select(decontamination.without_spans(F.col("text"), F.col("overlap.spans"))).first()[0] == "Keep this, é  (and) this."


def test_quality_measures_equal_their_definitions(spark, odd_docs):
    rows = line_quality.judge(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    for row in rows:
        text = texts[row.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        counts = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        repeated = {k + j for k in range(len(words) - 4) if counts[tuple(words[k : k + 5])] > 1 for j in range(5)}
        lines = [s for s in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", s)]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_boilerplate_goes_but_copies_stay(spark):
    own = lambda k: " ".join(f"own{chr(97 + k % 26)}{chr(97 + k // 26)}{chr(97 + j)}" for j in range(15))
    rows = [(k, f"Menu item {k} of the site\n{own(k)}", "h") for k in range(30)]
    rows += [(100 + k, f"Copied text {own(50)}\nIts second line {own(51)}", "h") for k in range(30)]
    rows += [(200, "Menu item 7 of the site\nonly a few more words of its own", "h"), (201, f"Menu item 5 of the site\n{own(60)}", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    texts = {r.doc_id: r.text for r in line_quality.clean(docs, max_docs=20).collect()}
    assert set(texts) == {r[0] for r in rows} - {200}
    assert texts[3] == own(3) and texts[104] == rows[34][1] and texts[201] == rows[-1][1]


def test_lines_of_a_host_that_is_mostly_template(spark):
    """Made-up pages: a menu of 40 words on every page, with long, short or no text of its own, against a plain count."""
    rng = random.Random(4)
    menu = [" ".join(f"menu{k}{j}" for j in range(8)) for k in range(5)]
    own = [[" ".join(rng.choices(["alpha", "beta", "gamma", "delta"], k=n)) + f" page{k}x"] if n else [] for k in range(60) for n in (14, 3, 0)]
    texts = ["\n".join(menu + lines) for lines in own] + ["\n".join(menu[:1] + ["a page of another kind with quite enough words of its own"])]
    rows = [(k, t, "host") for k, t in enumerate(texts)] + [(1000 + k, t, "other") for k, t in enumerate(texts[:30])]
    got = {r.doc_id: r for r in line_quality.judge(spark.createDataFrame(rows, "doc_id long, text string, source string"), max_docs=50).collect()}
    carriers = defaultdict(set)
    for _, text, host in rows:
        for line in text.split("\n"):
            carriers[host, re.sub("[0-9]+", "0", line)].add(text)
    for doc_id, text, host in rows:
        left = [line for line in text.split("\n") if len(carriers[host, re.sub("[0-9]+", "0", line)]) <= 50]
        words = sum(len(line.split()) for line in left)
        assert (got[doc_id].n_left, got[doc_id].kept) == (words, not got[doc_id].base_failed and words >= 10)
    assert {got[k].kept for k in range(0, 180, 3)} == {True} and not any(got[k].kept for k in range(180) if k % 3)


def test_licenses_are_found_in_place(spark, odd_docs):
    notices = license_scan.NOTICES["MIT"]
    filler = " ".join(f"word{k}" for k in range(300))
    made = [(100, f"{filler} {notices[2].upper()}, {filler}"), (101, notices[0]), (102, f"x {notices[0]} y"), (103, "Released under the same License")]
    docs = odd_docs.select("doc_id", "text").unionByName(spark.createDataFrame(made, "doc_id long, text string"))
    found = {r.doc_id: [(m.license, m.first_word) for m in r.m] for r in docs.select("doc_id", license_scan.license_matches(F.col("text")).alias("m")).collect()}
    assert [found[k][0][0] if found[k] else None for k in (100, 101, 102, 103)] == ["MIT", "MIT", "MIT", None]
    assert 280 <= found[100][0][1] <= 300
    assert not any(found[k] for k in range(11))


def test_related_licenses_are_told_apart():
    templates = [(name, notice) for name, notices in license_scan.NOTICES.items() for notice in notices]
    scanner = license_scan.Scanner(templates, 0.75)
    filler = " ".join(f"word{k}" for k in range(40))
    for name, notice in templates:
        for text in (notice, f"{filler} {notice}. {filler}", f"{notice}\n" * 3):
            assert list(scanner.scan([text])[0]) == [name]
    both = f"{license_scan.NOTICES['LGPL-3.0'][1]}; {license_scan.NOTICES['GPL-2.0'][1]}"
    assert [sorted(found) for found in scanner.scan([both, "", f"{filler} {both} {filler}"])] == [["GPL-2.0", "LGPL-3.0"], [], ["GPL-2.0", "LGPL-3.0"]]
    # A version without a notice of its own is none of the others.
    assert scanner.scan(["licensed under the GNU General Public License, version 1"]) == [{}]


def test_licenses_of_an_empty_table(spark):
    assert spark.createDataFrame([], "text string").select(license_scan.license_matches(F.col("text"))).collect() == []
