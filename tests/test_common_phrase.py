"""One phrase can hold most of the store: its cells must not meet in one task."""

import re

from phrasefill.operators import lookup


def _below(plan: str, pattern: str) -> list[str]:
    """The plan's nodes under the first one that matches ``pattern``."""
    lines = plan.splitlines()
    depth = lambda line: len(re.match(r"[\s:+-]*", line)[0])
    at = next(i for i, line in enumerate(lines) if re.search(pattern, line))
    under = []
    for line in lines[at + 1:]:
        if depth(line) <= depth(lines[at]):
            break
        under.append(line)
    return under


def test_cells_are_ranked_before_they_are_shuffled_to_the_asked_keys(spark):
    # Cells made up for the test: 'the,_,of' has 500 candidates, the other keys one each.
    cells = spark.range(510).selectExpr(
        "if(id < 500, 'the,_,of', concat('w', id, ',_')) query_key", "concat('c', id) qualifier", "id freq",
        "array(id) example_ids")
    keys = spark.createDataFrame([("the,_,of",), ("the,_,of",), ("w503,_",), ("absent,_",)], "query_key string")
    sentences = spark.range(510).selectExpr("id sentence_id", "1L score_e12")
    answers = lookup.answer_keys(keys, cells, sentences)

    under = _below(answers._jdf.queryExecution().optimizedPlan().toString(),
                   r"Window \[row_number\(\).*\], \[query_key#\d+\],")
    assert [line for line in under if "Join" in line and "strategy=broadcast" not in line] == []
    got = sorted((r["query_key"], r["rank"], r["candidate"], r["examples"]) for r in answers.collect())
    assert got == [("the,_,of", i, f"c{500 - i}", str(500 - i)) for i in range(1, 11)] + [("w503,_", 1, "c503", "503")]
