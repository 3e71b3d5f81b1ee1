"""Web pages, chat records and toxicity on small made-up examples."""

from __future__ import annotations

import json
import random

from pyspark.sql import functions as F

from axlerate.llm import chat_format, toxicity
from axlerate.llm.html_text import extract_text, main_text

LONG = "The story of the river is long, and it was told by many people who lived in the valley at that time."


def test_article_without_what_surrounds_it():
    page = f"""<!DOCTYPE html><title>No</title><style>p{{}}</style><script>var t = "</p>"; </script>
    <nav><a href="/x>y">Home</a></nav><div class="cookie-notice">{LONG}</div><header>Site</header>
    <article><h1>Title &amp; more</h1><p>{LONG}<br>Short <b>bold</b>er&nbsp;end.<p>Tiny.</p><div class=ad>{LONG}</div>
    <p><a href=x>Only links here</a></p></article><section id="comments"><p>{LONG}</p></section><!-- <p>x --><footer>{LONG}</footer>"""
    assert main_text(page) == f"Title & more {LONG} Short bolder end. Tiny."


def test_pages_without_an_article_element():
    menu = "<div><a href=a>One</a> <a href=b>Two</a></div>"
    assert main_text(f"{menu}<div>Small menu note</div>{menu}<h2>Near text</h2><p>{LONG}</p>") == f"Near text {LONG}"
    assert main_text("just words < 3 & more") == "just words < 3 & more"
    assert main_text("<p unclosed") == main_text(None) == main_text("") == ""


def test_names_around_the_whole_article_do_not_drop_it():
    menu, field = "<nav><a href=a>One</a></nav>", "<input type=hidden name=state><input name=q>"
    for page in (
        f"<form action=/>{menu}{field}<h1>Title</h1><p>{LONG}<p>{LONG}</form>",
        f"<div class='layout has-sidebar'>{menu}<h1>Title</h1><p>{LONG}<p>{LONG}</div>",
        f"<div class='layout has-sidebar'>{menu}<article><h1>Title</h1><p>{LONG}<p>{LONG}</article></div>",
        f"{menu}<main><article class='post tag-social'><h1>Title</h1><p>{LONG}<p>{LONG}</article></main>",
        f"<article class='post tag-social'><h1>Title</h1><p>{LONG}<p>{LONG}</article><div id=comments><article>{LONG * 4}</article></div>",
    ):
        assert main_text(page) == f"Title {LONG} {LONG}"
    assert main_text(f"<p>{LONG}<form><p>{LONG}<input name=mail></form>") == LONG


def test_comments_longer_than_the_article_stay_out():
    comments = "".join(f"<p>{LONG} {k}</p>" for k in range(6))
    assert main_text(f"<h1>Title</h1><p>{LONG}</p><div id=comments>{comments}</div>") == f"Title {LONG}"


def test_apostrophes_in_markup():
    """A quote delimits a value only after the equals sign."""
    for tag in ("<p class=it's>", "<p it's>", "<p title='a > b'>", '<p title = "it\'s > b">'):
        assert main_text(f"{tag}{LONG} It's here.</p><p>{LONG}</p>") == f"{LONG} It's here. {LONG}"


def test_long_paragraphs_are_text_in_any_language():
    menu = "<nav><a href=a>One</a></nav><div><a href=b>Two</a></div>"
    polish = "Rzeka płynie przez dolinę od tysięcy lat, a jej historię opowiadali kolejni mieszkańcy wiosek."
    code = "total = sum(prices[k] * amounts[k] for k in range(len(prices))); print(total, file=report)"
    for text in (polish, code, "河流穿过山谷" * 15):
        assert main_text(f"{menu}<p>{text}</p>{menu}<footer>Imprint</footer>") == text


def test_plain_text_menus_and_imprints_stay_out():
    menu = "Home Products Services Company Careers Contact Support Downloads Partners Press Legal"
    imprint = "Example Media Ltd, 12 Main Street, Springfield, registered number 12345, phone 555 0100"
    table = "January 12 mm, February 14 mm, March 31 mm, April 55 mm, May 61 mm, June 48 mm"
    code = "total = sum(prices[k] * amounts[k] for k in range(len(prices))); print(total, file=report)"
    page = f"<div>{menu}</div><h1>Rivers</h1><p>{LONG}</p><div>{table}</div><p>{LONG}</p><pre>{code}</pre><div>{imprint}</div>"
    assert main_text(page) == f"Rivers {LONG} {table} {LONG} {code}"
    assert main_text(f"<article><p>{LONG}</p><p>{table}</p></article>") == f"{LONG} {table}"


def test_long_pages_keep_every_paragraph():
    paragraphs = [f"{LONG} {k}" for k in range(20_000)]
    assert main_text("<nav>Menu</nav>" + "".join(f"<p>{p}" for p in paragraphs)) == " ".join(paragraphs)


def test_extraction_keeps_every_row(spark):
    rows = spark.createDataFrame([(None,), ("",), ("<p>a</p>",)], "html string").select(extract_text(F.col("html")).alias("t")).collect()
    assert sorted(r.t for r in rows) == ["", "", "a"]


def test_layouts_become_the_same_turns():
    turns = [("user", "hi"), ("assistant", "yes")]
    for record in (
        {"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "yes"}], "id": 3},
        {"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "yes"}]},
        {"instruction": "hi", "output": "yes", "input": None},
        {"prompt": "hi", "completion": "yes"},
        {"question": "hi", "answer": "yes", "meta": {"tags": [1, 2]}},
    ):
        assert chat_format.canonical_turns(record)[1] == turns
    assert chat_format.canonical_turns({"text": "hi"}) is None
    assert chat_format.canonical_turns({"messages": []}) == ("messages", [])


def test_turns_read_back_exactly():
    rng = random.Random(1)
    part = lambda: "".join(rng.choices(["<|", "|>", "\\", "\n", "turn", "end", "<", "|", "n", "é"], k=rng.randrange(8)))
    for _ in range(2000):
        turns = [(rng.choice(["user", "assistant", part()]), part()) for _ in range(rng.randrange(4))]
        text, loss = chat_format.write_turns(turns)
        assert chat_format.read_turns(text) == turns
        assert [chat_format.unescape(text[a:b]) for a, b in loss] == [t for role, t in turns if role == "assistant"]


def test_rows_of_turns_and_unknown_records(spark):
    rows = spark.createDataFrame([(1, 1, "assistant", None), (1, 0, "user", "q"), (2, 0, None, "x")], "conv_id long, turn long, role string, text string")
    records = {r.conv_id: json.loads(r.record) for r in chat_format.conversation_records(rows).collect()}
    assert records[1]["messages"] == [{"role": "user", "content": "q"}, {"role": "assistant", "content": ""}]
    odd = spark.createDataFrame([("{",), (None,), ('{"a": 1}',)], "r string").select(chat_format.format_records(F.col("r")).alias("f"))
    assert all(r.f.text is None for r in odd.collect())


def test_unseen_forms_of_insults_are_found(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices(["ta", "re", "no", "li", "mo", "sen"], k=rng.randrange(1, 5)))
    text = lambda *more: " ".join(sorted([word() for _ in range(30)] + list(more), key=lambda _: rng.random()))
    ends = ["", "ing", "ed", "y", "er"]  # "gruxbal" and "fizzwop" are made-up insults
    rows = [(text(rng.choice(["gruxbal", "fizzwop"]) + rng.choice(ends)), 1) for _ in range(150)] + [(text(), 0) for _ in range(300)]
    model = toxicity.train(spark.createDataFrame([*rows, (None, 1), ("x", None)], "text string, toxic int"))
    tests = [text("gruxbalish"), text("Fizz-wop!"), text("g.r.u.x.b.a.l"), text("gruxxbal"), text("g r u x b a l"), text(), text(), "", None]
    scored = spark.createDataFrame(list(enumerate(tests)), "k int, text string").select("k", toxicity.toxicity(F.col("text"), model).alias("s")).collect()
    assert [r.s >= 0.7 for r in sorted(scored)] == [True] * 5 + [False] * 4


def test_no_labels_find_nothing(spark):
    model = toxicity.train(spark.createDataFrame([], "text string, toxic int"))
    assert spark.createDataFrame([("any text",)], "text string").select(toxicity.toxicity(F.col("text"), model)).first()[0] < 0.5
