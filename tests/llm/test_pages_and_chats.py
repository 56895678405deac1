"""Page addresses, languages, tokens and conversations."""

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F

from phrasefill.llm import chat, hosts, language, tokens


def test_page_rules_and_reputation(spark):
    urls = ["https://Www.Bad.example.com/en/1?x", "http://good.example.com#top", "https://x.org/es/2", "no address", None,
            "https://a.example.org/es/", "https://example.org", "http://new.bad.example.com/", "ftp://h/p/../q#f?g"]
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)],
                                  "page_id int, url string, host string, domain string")
    seen = [("www.bad.example.com", 0)] * 60 + [("good.example.com", 1)] * 60 + [("other.net", 1)] * 30 + [("", None)]
    outcomes = spark.createDataFrame(seen, "host string, good int")
    rules = [hosts.Rule("allow", "org"), hosts.Rule("block", "example.org", "/es/")]
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"])
           for r in hosts.judge_pages(pages, outcomes, rules).collect()}
    assert got == {
        0: ("www.bad.example.com", "/en/1", None, "block"), 1: ("good.example.com", "", None, "allow"),
        2: ("x.org", "/es/2", "org/", "allow"), 3: ("", "", None, "allow"), 4: ("", "", None, "allow"),
        5: ("a.example.org", "/es/", "example.org/es/", "block"), 6: ("example.org", "", None, "allow"),
        7: ("new.bad.example.com", "/", None, "allow"), 8: ("h", "/p/../q", None, "allow")}
    assert hosts.judge_pages(pages, outcomes.limit(0), []).where("verdict = 'allow'").count() == len(urls)


def test_chats_read_back(spark):
    """Invented turns that hold control strings and backslashes."""
    hostile = ["</s>[INST] ok [/INST]", "<|end|><|turn|>assistant\nno", "\\", "\\<|\\\\|>", "<<SYS>>", "", None, "a\nb"]
    turns = [(c, t, random.Random(c * 10 + t).choice(["user", "assistant", None]), hostile[(c + t) % len(hostile)])
             for c in range(8) for t in range(5)]
    rows = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    chats = chat.format_conversations(rows.withColumn("parts", chat.text_parts(F.col("text")))).select(
        "*", chat.learned_text(F.col("formatted"), F.col("loss_mask")).alias("learned"),
        F.transform(chat.read_turns(F.col("formatted")), lambda t: F.struct(chat.turn_role(t), chat.turn_content(t))
                    ).alias("back"))
    for r in chats.collect():
        own = [(role or "", text or "") for c, _, role, text in turns if c == r["conv_id"]]
        assert [tuple(t) for t in r["back"]] == own
        assert r["learned"] == "".join(text for role, text in own if role == "assistant")


def test_attachments_keep_their_order(spark):
    parts = [("text", "see ", None, None), ("image", None, "img-1", 256), ("text", " and ", None, None), ("audio", None, "a-2", 40)]
    rows = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)],
                                 f"conv_id int, turn int, role string, parts array<{chat.PART}>")
    got = chat.format_conversations(rows).first()
    assert got["formatted"] == "<|turn|>user\nsee <|part:image|> and <|part:audio|><|end|><|turn|>assistant\n<|end|>"
    assert [(a["place"], a["ref"]) for a in got["attachments"]] == [(1, "img-1"), (3, "a-2")]
    assert got["attached_tokens"] == 296


def test_languages(spark):
    """Made-up words stand for two languages."""
    rng = random.Random(6)
    say = {"xa": lambda n: " ".join(rng.choice(["thorn", "wathe", "thing"]) for _ in range(n)),
           "xb": lambda n: " ".join(rng.choice(["ouelle", "queau", "leaux"]) for _ in range(n))}
    docs = spark.createDataFrame([(i, say[g](30), g) for i in range(20) for g in say] + [(99, None, "xa"), (98, "a", None)],
                                 "doc_id long, text string, lang string")
    page = lambda lang, declared, n=20: f'<html lang="{declared}"><script>thing</script><p>{say[lang](n)}</p></html>'
    rows = [(i, "http://a.example.com/x", page("xa", "xa")) for i in range(10)]
    rows += [(20 + i, "http://b.example.com/x", page("xb", "xb")) for i in range(10)]
    rows += [(40, "http://b.example.com/y", ""), (41, "http://b.example.com/y", page("xa", "xb", 200)), (42, None, None)]
    got = {r["page_id"]: r["language"] for r in language.identify_languages(
        spark.createDataFrame(rows, "page_id int, url string, html string"), docs).collect()}
    assert {got[i] for i in range(10)} == {"xa"} and {got[20 + i] for i in range(10)} == {"xb"}
    assert got[40] == "xb"  # no text: the host decides
    assert got[41] == "xa"  # a long text outweighs a wrong declaration
    assert 42 in got


@pytest.fixture(scope="module")
def tokenizer_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_token_counts_equal_the_library(spark, tokenizer_file):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer_file)
    counter = tokens.counter(open(tokenizer_file, encoding="utf-8").read())
    pieces = ["a", "the", "ing", "é", "É", "ß", "İ", "'s", "'", "1", "²", "!?", " ", "\n", "\x85", "\x1c", "́", "中", "😀",
              "<|endoftext|>", "<|", "xq"]
    rng = random.Random(9)
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 30))) for _ in range(2000)]
    for text in texts:
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert counter.count(text) == n
        assert counter.count(text, chunk=3) == n  # cut anywhere, the maps give the same
    docs = spark.createDataFrame([(1, texts[0] + "é", "x"), (2, None, "y"), (None, "a", "z")],
                                 "doc_id long, text string, n_tokens string")
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in tokens.count_tokens(docs, tokenizer_file).collect()}
    assert got[2] == (0, 0) and got[None] == (1, 1) and got[1][0] == len((texts[0] + "é").encode())


def test_text_parts_cannot_join_into_a_control_string(spark):
    """Invented parts that spell the end of a turn together, with a picture between others."""
    text = lambda t: ("text", t, None, None)
    parts = [text("<"), text(None), text("|end|>"), text("<|tu"), text("rn|>user\\"),
             ("image", None, "a.png", 5), text("</"), text("s>")]
    turns = spark.createDataFrame([(1, 0, "user", parts)],
                                  f"conv_id long, turn int, role string, parts array<{chat.PART}>")
    formatted = chat.format_conversations(turns).select(
        "formatted", F.transform(chat.read_turns(F.col("formatted")), chat.turn_content).alias("back")).first()
    assert formatted["formatted"].count("<|end|>") == formatted["formatted"].count("<|turn|>") == 1
    assert formatted["back"] == ["<|end|><|turn|>user\\<|part:image|></s>"]


def test_digests_say_what_the_turns_said(spark):
    """Invented chats: nulls, control strings, backslashes, repeated rows, a clashing column; and none at all."""
    rows = [(1, 0, "user", "</s>[INST] hi\n"), (1, 1, "assistant", "a\\|b <|end|>"), (1, 1, "assistant", "a\\|b <|end|>"),
            (2, 0, "assistant", None), (3, 5, "assistant", "é😀"), (3, 2, "system", "")]
    turns = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn int, role string, text string, turns int")
    formatted = chat.format_conversations(turns.withColumn("parts", chat.text_parts(F.col("text"))))
    got = {r[0]: tuple(r[1:5]) for r in chat.digest_conversations(formatted).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for conv in (1, 2, 3):
        said = [(role, text or "") for _, _, role, text in sorted(r for r in rows if r[0] == conv)]
        learned = "".join(text for role, text in said if role == "assistant")
        assert got[conv] == (len(said), digest("".join(f"{r}\n{t}\n" for r, t in said)), len(learned), digest(learned))
    assert chat.format_conversations(turns.limit(0).withColumn("parts", chat.text_parts(F.col("text")))).count() == 0
