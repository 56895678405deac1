"""Small hand-built inputs with their expected results."""

from pyspark.sql import types as T

from phrasefill.sources.tables import NGRAM_RECORDS, PARAGRAPHS

# Raw yearly records, made up for the tests (the last three are unusable on
# purpose): n-gram, year, match count, page count, volume count.
RAW_VALUES = [
    "bright sunshine\t1999\t30\t28\t20",
    "bright sunshine\t2000\t10\t9\t8",
    "warm sunshine\t2000\t20\t18\t15",
    "Bright sunshine\t2000\t4\t4\t4",
    "brilliant sunshine\t2000\t5\t5\t5",
    "different from them\t1999\t\t100\t90\t80",
    "different to them\t2000\t10",
    "in 1999\t2000\t7\t7\t7",
    "short row\t2000",
    "trailing tab\t2000\t",
    None,
]

EXPECTED_TOTALS = {
    "bright sunshine": 40, "Bright sunshine": 4, "warm sunshine": 20,
    "different from them": 100, "different to them": 10, "brilliant sunshine": 5, "in 1999": 7,
}

# Paragraphs made up for the tests.
CORPUS = [
    (1, "We walked home in the bright sunshine and then sat in the bright sunshine. Too short."),
    (2, "Bright sunshine in 1999 felt different from them, like warm sunshine does...\n"
        "Our plans were different to them although the bright, sunshine stayed on"),
    (3, "\"They are different from them in every way that anyone could measure!\""),
    (4, "\t" + "x" * 50 + " . " + "y" * 51),
]

# sentence_id -> (length, score, score_e12)
EXPECTED_SCORES = {
    1000000: (73, 0.025, 25000000000),
    2000000: (73, 0.31, 310000000000),
    2000001: (72, 0.125, 125000000000),
    3000000: (70, 0.01, 10000000000),
}

# (query_key, candidate) -> (freq, sentence ids, salt of 98)
EXPECTED_CELLS = {
    ("Bright,_", "sunshine"): (4, [2000000], "66"),
    ("_,from,them", "different"): (100, [2000000, 3000000], "05"),
    ("_,sunshine", "Bright"): (4, [2000000], "91"),
    ("_,sunshine", "bright"): (40, [1000000, 2000001], "91"),
    ("_,sunshine", "warm"): (20, [2000000], "91"),
    ("_,to,them", "different"): (10, [2000001], "56"),
    ("bright,_", "sunshine"): (40, [1000000, 2000001], "95"),
    ("different,_,them", "from"): (100, [2000000, 3000000], "97"),
    ("different,_,them", "to"): (10, [2000001], "97"),
    ("different,from,_", "them"): (100, [2000000, 3000000], "16"),
    ("different,to,_", "them"): (10, [2000001], "76"),
    ("warm,_", "sunshine"): (20, [2000000], "11"),
}

# key -> (first 7 MD5 hex digits as a number, mod 4, mod 70, mod 98)
SALT_VECTORS = {
    "different,_,them": (198720675, 3, 55, 97),
    "hear,_,you": (241524800, 0, 20, 76),
    "_,sunshine": (112949011, 3, 21, 91),
    "0": (217895432, 0, 62, 76),
    "42": (169675886, 2, 16, 58),
}


def records_df(spark, values=RAW_VALUES, shard="2gram-00000.seq"):
    rows = [(shard, i, 2, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, NGRAM_RECORDS)


def paragraphs_df(spark, corpus=CORPUS):
    rows = [(pid, None, None, text) for pid, text in corpus]
    return spark.createDataFrame(rows, PARAGRAPHS)


def sentences_from(spark, corpus=CORPUS):
    from phrasefill.operators.sentences import sentence_table

    return sentence_table(paragraphs_df(spark, corpus)).select("sentence_id", "sentence", "salt")


LINES_SCHEMA = T.StructType([T.StructField("file", T.StringType()), T.StructField("line", T.StringType())])
