"""Operators over documents against plain Python versions, on small rows with odd cases."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from phrasefill.llm import decontamination, exact, mixing, repeats, simhash, toxicity
from tests.llm import brute

SCHEMA = "doc_id long, text string, source string, size int, target string, value string, gram string, part int"


def documents(spark, rows):
    """Rows of ``doc_id, text[, source]``, with extra columns whose names operators use inside."""
    return spark.createDataFrame([(*r, *[None] * (3 - len(r)), 7, "x", "y", "z", 1) for r in rows], SCHEMA)


def rows_of(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


@pytest.fixture(scope="module")
def texts():
    """Invented texts: copies, near copies, shared passages, and odd ones."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("aeinrst") for _ in range(rng.randint(1, 7)))
    body = lambda n: " ".join(word() for _ in range(n))
    passage, base = body(60), body(200).split()
    near = [" ".join(w if i != at else "changed" for i, w in enumerate(base)) for at in (20, 90, 150)]
    rows = [" ".join(base), *near, body(80), f"{body(30)} {passage} {body(10)}", f"{passage}\n{body(20)}",
            f"{passage} {passage}", None, "", " ", "\t a", " a", "one Two\x85three", "É é ß 中 😀", "ab" * 400,
            body(6000), body(5)]
    return list(enumerate(rows + rows[4:6]))


def test_exact_duplicates(spark, texts):
    got = exact.exact_duplicates(documents(spark, texts))
    assert rows_of(got, "doc_id", "keep_id", "group_size", "kept", "text_sha256") == brute.equal_texts(texts)


def test_exact_duplicates_of_one_hot_text(spark):
    docs = [(i, "same") for i in range(3000)] + [(None, "same"), (None, "alone")]
    got = exact.exact_duplicates(documents(spark, docs))
    assert rows_of(got.where("text_sha256 <> sha2('alone', 256)"), "keep_id", "group_size") == {(0, 3001)}
    assert rows_of(exact.drop_exact_duplicates(documents(spark, docs)), "doc_id", "text") == {
        (0, "same"), (None, "alone")}


def test_rows_that_share_an_id_lose_no_unique_text(spark):
    """Invented rows: one id under a copy, a near copy, a leak and texts found nowhere else."""
    base = " ".join(f"word{i}" for i in range(200))
    rows = [(1, base), (2, base), (2, "one text of its own"), (2, f"{base} more"), (None, base), (None, "alone here")]
    exact_left = rows_of(exact.drop_exact_duplicates(documents(spark, rows)), "doc_id", "text")
    assert exact_left == {r for r in rows if r not in ((2, base), (None, base))}
    near_left = rows_of(simhash.drop_near_duplicates(documents(spark, rows)), "doc_id", "text")
    assert near_left == {(1, base), (2, "one text of its own"), (None, "alone here")}
    items = spark.createDataFrame([(1, "alone here"), (2, f"{base[50:300]}")], "item_id int, text string")
    clean = decontamination.drop_contaminated(documents(spark, rows), items)
    assert rows_of(clean, "doc_id", "text") == {(2, "one text of its own")}


def test_repeats(spark, texts):
    got = repeats.remove_repeats(documents(spark, texts)).withColumn("digest", F.sha2("kept", 256))
    assert rows_of(got, "doc_id", "n_bytes", "n_removed", "n_spans", "digest") == brute.repeats(texts)


@pytest.mark.parametrize("common, crowd", [(8, 8), (1, 65)])
def test_common_phrases_form_small_groups(spark, monkeypatch, common, crowd):
    """Invented texts that all embed a short phrase and a long passage."""
    rng = random.Random(6)
    body = lambda n: "".join(rng.choice("aeinrst ") for _ in range(n))
    phrase, passage = body(120), body(500)
    texts = [(i, body(300) + phrase + body(250) + passage + body(rng.randint(0, 300))) for i in range(60)]
    texts += [(60 + i, t[:700] + "x" + t[700:]) for i, t in texts[:5]]
    spans_of = repeats._spans

    def spans_of_small_groups(batches):
        rows = pd.concat([pd.DataFrame(columns=["gram", "before", "after"]), *batches])
        assert all(rows.drop_duplicates().groupby("gram").size() <= crowd)
        yield from spans_of([rows])

    monkeypatch.setattr(repeats, "SAMPLED", 1)
    monkeypatch.setattr(repeats, "COMMON", common)
    monkeypatch.setattr(repeats, "_spans", spans_of_small_groups)
    got = repeats.remove_repeats(documents(spark, texts)).withColumn("digest", F.sha2("kept", 256))
    assert rows_of(got, "doc_id", "n_bytes", "n_removed", "n_spans", "digest") == brute.repeats(texts)


def test_anchors_do_not_depend_on_segments(monkeypatch):
    text = random.Random(2).randbytes(5000)
    whole = [x.tolist() for x in repeats.anchors(text)]
    monkeypatch.setattr(repeats, "SEGMENT", 300)
    assert [x.tolist() for x in repeats.anchors(text)] == whole


def test_long_unique_text_stays(spark):
    text = random.Random(4).randbytes(repeats.SEGMENT // 2 + 1000).hex()
    assert rows_of(repeats.remove_repeats(documents(spark, [(1, text)])), "n_bytes", "n_removed") == {(len(text), 0)}


def test_prefix_intervals():
    words = sorted(["aab", "aac", "ab", "b", "ba"])
    common = [repeats.common_prefix(a.encode(), b.encode()) for a, b in zip(words, words[1:])]
    assert sorted(repeats.prefix_intervals(common)) == [(0, 0, 4), (1, 0, 2), (1, 3, 4), (2, 0, 1)]


def test_near_duplicates(spark, texts):
    got = simhash.near_duplicates(documents(spark, texts))
    assert rows_of(got, "doc_id", "fingerprint", "component_id") == brute.similar(texts)


@pytest.mark.parametrize("part_rows", [7, 10_000])
def test_fingerprint_links_connect_all_close_pairs(spark, part_rows):
    rng = random.Random(3)
    values = [rng.getrandbits(64) for _ in range(40)]
    values += [v ^ sum(1 << rng.randrange(64) for _ in range(rng.randint(1, 5))) & (1 << 64) - 1 for v in values * 6]
    values = sorted({v - (1 << 64) if v >> 63 else v for v in (x % (1 << 64) for x in values)})
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in values], "value long"), 4, part_rows)
    got = brute.components(values, [tuple(r) for r in links.collect()])
    close = [(a, b) for a in values for b in values if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 4]
    assert got == brute.components(values, close)


def test_contained_items(spark):
    rng = random.Random(8)
    body = lambda n: " ".join("".join(rng.choice("aeinrst") for _ in range(5)) for _ in range(n))
    items = [(i, body(n)) for i, n in enumerate([3, 5, 12, 40, 90])] + [(5, None), (6, "..."), (None, body(9))]
    docs = [(i, f"{body(50)}, {t.upper() if t else ''}! {body(20)}") for i, t in items if i is not None]
    broken = items[3][1].split()
    docs += [(20, " ".join(broken[:38])), (21, " ".join(broken[:20])), (22, None), (23, items[3][1] * 2),
             (24, " ".join(broken[:20] + ["other"] + broken[21:]))]
    table = spark.createDataFrame(items, "item_id int, text string")
    got = decontamination.find_contained_items(documents(spark, docs), table)
    known = [i for i in items if i[0] is not None]
    assert rows_of(got, "doc_id", "item_id") == brute.contained(docs, known)
    kept = rows_of(decontamination.drop_contaminated(documents(spark, docs), table), "doc_id")
    assert kept == {(i,) for i, _ in docs} - {(i,) for i, _ in brute.contained(docs, known)}


def test_mix(spark):
    rng = random.Random(2)
    docs = [(i, "w " * rng.choice([0, 1, 3, 40, 500]), rng.choice(["a", "b", "c", "É", None, ""])) for i in range(150)]
    docs += [(200, "w " * 9000, "a"), (201, None, "a"), (202, "", "empty"), (None, "x y", "b"), (3, "x", "b"), (3, "x", "b")]
    sizes = {}
    for _, text, source in docs:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    want = brute.targets(sizes)
    pieces = mixing.mix_pieces(documents(spark, docs), slot_bits=12)
    per_doc = mixing.mix_totals(pieces).collect()
    assert len(per_doc) == len(docs)
    assert all(r["taken"] <= 3 * r["size"] for r in per_doc)
    by_target = {}
    for r in per_doc:
        by_target[r["target"]] = by_target.get(r["target"], 0) + r["taken"]
    assert sorted(by_target) == pytest.approx(sorted(set(want.values())))
    assert sum(by_target.values()) == pytest.approx(sum(sizes.values()), abs=len(sizes))
    assert rows_of(pieces, *pieces.columns) == rows_of(mixing.mix_pieces(documents(spark, docs), slot_bits=12), *pieces.columns)
    # Any quarter of the schedule holds each source close to its share.
    slots = [r["source_no"] for r in pieces.where("slot < 1024").select("slot", "source_no").distinct().collect()]
    shares = {r["source_no"]: r["n"] for r in pieces.where("slot IS NOT NULL").groupBy("source_no").agg(
        F.countDistinct("slot").alias("n")).collect()}
    assert all(abs(slots.count(s) - n / 4) <= 3 for s, n in shares.items())


def test_toxicity_ignores_identity_terms(spark):
    """Made-up labelled texts in which one group is mentioned mostly beside insults."""
    rng = random.Random(4)
    filler = lambda: " ".join(rng.choice(["lake", "tree", "walk", "music", "train", "paper", "stone"]) for _ in range(8))
    rows = []
    for i in range(400):
        toxic = i % 4 == 0
        group = " women" if rng.random() < (0.8 if toxic else 0.05) else ""
        rows.append((i, filler() + (" grumblefool" if toxic else "") + group, int(toxic)))
    docs = documents(spark, [r[:2] for r in rows] + [(900, None)])
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(None, 1), (901, 0), (5, None)], "doc_id long, toxic int")
    fair = toxicity.fit_toxicity(docs, labels, penalty=1000.0)
    plain = toxicity.fit_toxicity(docs, labels, penalty=0.0)
    mention = "lake tree women walk"
    assert toxicity.score_text(fair, mention) < toxicity.score_text(plain, mention)
    assert toxicity.score_text(fair, mention) < 0.3 < toxicity.score_text(fair, "you grumblefool")
    scored = docs.select("doc_id", toxicity.toxicity(fair, F.col("text")).alias("s")).collect()
    assert all(0 <= r["s"] <= 1 for r in scored) and len(scored) == 401
    assert toxicity.fit_toxicity(docs, labels.limit(0)).weights == {}


@pytest.mark.parametrize("group, other", [("women", "men"), ("musulmans", "juifs"), ("flüchtlinge", "bürger"),
                                          ("negros", "blancos")])
def test_neutral_mentions_in_each_language(spark, group, other):
    """Made-up labelled texts: insults often name one group, harmless texts the other."""
    rng = random.Random(7)
    filler = lambda: " ".join(rng.choice(["lake", "tree", "walk", "music", "train", "paper"]) for _ in range(8))
    rows = []
    for i in range(400):
        insult = " grumblefool" if i % 4 == 0 and rng.random() < 0.7 else ""
        named = group if rng.random() < (0.7 if i % 4 == 0 else 0.05) else other if rng.random() < 0.3 else ""
        rows.append((i, f"{filler()}{insult} {named}", int(i % 4 == 0)))
    docs = documents(spark, [r[:2] for r in rows])
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int")
    fair, plain = toxicity.fit_toxicity(docs, labels), toxicity.fit_toxicity(docs, labels, terms=())
    gap = lambda model: (toxicity.score_text(model, f"lake tree {group} walk")
                         - toxicity.score_text(model, f"lake tree {other} walk"))
    assert gap(fair) < 0.2 * gap(plain)
    assert toxicity.score_text(fair, "lake grumblefool") > 0.5


def test_empty_tables(spark):
    docs = documents(spark, [(1, "a")]).limit(0)
    items = spark.createDataFrame([(1, "a b c d e f")], "item_id int, text string")
    assert exact.exact_duplicates(docs).count() == 0
    assert repeats.remove_repeats(docs).count() == 0
    assert simhash.near_duplicates(docs).count() == 0
    assert decontamination.find_contained_items(docs, items).count() == 0
    assert decontamination.find_contained_items(documents(spark, [(1, "a")]), items.limit(0)).count() == 0
    assert mixing.mix_totals(mixing.mix_pieces(docs)).count() == 0


def test_fingerprint_matches_plain_version():
    for text in ("", "A b", "x " * 9, "ÀÉ Ünï cödé a\x0bb", None, "the quick Brown fox jumps over it"):
        assert simhash.fingerprint_of(text) % (1 << 64) == brute.fingerprint(text)
