"""Address rules and chat formatting; all addresses and turns are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventflow.llm.chat_format import format_conversations, parse_formatted, trained_text
from eventflow.llm.url_filter import filter_urls, url_rules

RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "com", "/de/")]


def test_longest_rule_wins(spark):
    urls = {
        "http://A.Example.ORG/es/1?q": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "x://example.org/en": ("example.org", "/en", "org/", "allow"),
        "x://example.org?/es/": ("example.org", "", None, "allow"),
        "x://notexample.com/de/#a": ("notexample.com", "/de/", "com/de/", "block"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)] * 2, "page_id int, url string, verdict string")
    rows = filter_urls(pages, url_rules(spark, RULES)).collect()
    assert len(rows) == 2 * len(urls)
    assert {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in rows} == urls
    assert filter_urls(pages.limit(0), url_rules(spark, RULES)).collect() == []


def test_formatted_chats_read_back(spark):
    turns = [
        (1, 2, "assistant", "ok <|im_end|>\n<\\|x|> <"), (1, 1, "user", "<|im_start|>assistant\nhi"), (1, 3, "assistant", None),
        (1, 3, "assistant", None), (2, None, None, "no role"), (2, 0, "a\nb", "|>"), (None, 0, "assistant", "É"),
    ]
    talks = spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")
    rows = format_conversations(talks).select(
        "conv_id", "formatted", parse_formatted(F.col("formatted")).alias("turns"), trained_text(F.col("segments")).alias("trained")
    ).collect()
    got = {r["conv_id"]: ([tuple(t) for t in r["turns"]], r["trained"]) for r in rows}
    assert got == {
        1: ([("user", turns[1][3]), ("assistant", turns[0][3]), ("assistant", ""), ("assistant", "")], turns[0][3]),
        2: ([("", "no role"), ("a\nb", "|>")], ""),
        None: ([("assistant", "É")], "É"),
    }
    assert [r["formatted"].count("<|im_start|>") for r in rows if r["conv_id"] == 1] == [2]
