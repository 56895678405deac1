"""Repairing the structure of conversations with the cheapest edits.

A sound conversation has roles whose initials read ``(s?(ua)+)?``: perhaps a
system turn, then user and assistant in turn, or nothing at all. Rows are kept
(free), given the other role, deleted, or joined by new empty turns. The edits
of a conversation are its audit, one initial each: Delete, Insert, Keep, Rerole.

A cost table over rows and the role before them leaves only arcs that lie on a
cheapest path. Many paths may tie. Nodes are then ranked by the least audit of
length 1, 2, 4, ... that starts at them with each edit: the rank for twice the
length is that of the pair (own rank, least rank at the node one length on).
The edit of least rank sets a node's pointer, pointers double with the length,
and the least path is read off them. All conversations of a batch share these
steps.

Defined cases: a null role or text is one space. Rows come in order of ``turn``
(null first), then role and text. Rows of a null ``conv_id`` are one
conversation. Repeated rows are duplicates. Extra columns are ignored. A
conversation is built in one task, like the text a model learns from.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phrasefill.llm.storage import share_package

NOT_SPACE = r"[^\x20\x09-\x0D]"
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
REROLE, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3  # costs; UNFINISHED is for a truncated row that stays

# States are the initial of the role before: none yet, s, u, a.
NONE, SYSTEM, USER, ASSISTANT = range(4)
NEXT = np.array([USER, USER, ASSISTANT, USER])  # the role a new or changed turn gets
ALLOWED = np.zeros((4, 4), bool)  # state, role of the row
ALLOWED[NONE, [SYSTEM, USER]] = ALLOWED[SYSTEM, USER] = ALLOWED[USER, ASSISTANT] = ALLOWED[ASSISTANT, USER] = True
NEVER = 1 << 40
EDITS = np.array(list(" DIKR"))  # in ASCII order, so that a letter's place is its rank; the first ends an audit


def _cheapest_arcs(codes: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per node the cost to the end, which edits begin a cheapest path, and the nodes they lead to.

    Node ``4 * place + state`` stands before a row, or behind the last one; a
    conversation of n rows has n + 1 places up to its end. ``codes`` holds
    ``4 * fault + role`` of each place's row. Edits are numbered as in ``EDITS``.
    """
    n = len(codes)
    cost = np.full((n, 4), NEVER)
    cheapest, target = np.zeros((n, 4, 5), bool), np.zeros((n, 4, 5), np.int64)
    for back in range(int(sizes.max(initial=0)) + 1):
        at = (ends - back)[sizes >= back]
        options = np.full((len(at), 4, 5), NEVER)
        fault, role = codes[at, None] // 4, codes[at, None] % 4
        if back == 0:
            options[:, [NONE, ASSISTANT], 0] = 0
        else:
            after = cost[at + 1]
            stays = UNFINISHED * (fault == TRUNCATED) + NEVER * ((fault == BLANK) | (fault == DUPLICATE))
            options[:, :, 1] = after + DELETE
            options[:, :, 3] = np.where(ALLOWED[:, role[:, 0]].T, np.take_along_axis(after, role, 1) + stays, NEVER)
            options[:, :, 4] = after[:, NEXT] + stays + REROLE
        best = options.min(axis=2)
        for _ in range(2):  # a new turn leads to another state at the same place
            best = np.minimum(best, best[:, NEXT] + INSERT)
        options[:, :, 2] = best[:, NEXT] + INSERT
        cost[at], cheapest[at] = best, options == best[:, :, None]
        here = 4 * at[:, None]
        same = here + np.arange(4)
        moves = np.stack(np.broadcast_arrays(same, same + 4, here + NEXT, here + 4 + role, here + 4 + NEXT), axis=2)
        target[at] = np.where(cheapest[at], moves, same[:, :, None])
    return cost.ravel(), cheapest.reshape(-1, 5), target.reshape(-1, 5)


def least_paths(cheapest: np.ndarray, target: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The edits of the least audit from each node of ``first``, and the nodes they start from.

    An edit and the state before it fix the state after it, so equal audits
    from one node lead to one node.
    """
    ranks = np.where(cheapest, np.arange(5), 5)
    every = np.arange(len(ranks))
    edits, steps = ranks.argmin(axis=1), []
    while not steps or edits[steps[-1][first]].any():
        steps.append(target[every, ranks.argmin(axis=1)])
        pairs = ranks * (ranks.max() + 1) + ranks.min(axis=1)[target]
        ranks = np.unique(pairs, return_inverse=True)[1].reshape(pairs.shape)
        target = steps[-1][target]
    path = first[:, None]
    for step in reversed(steps):  # each halves the distance between the nodes known
        path = np.stack([path, step[path]], axis=2).reshape(len(first), -1)
    return edits[path], path


def plan_edits(conversations: list[np.ndarray]) -> list[tuple[int, str, list[int], list[str | None]]]:
    """Cost, audit, and per repaired turn its row (-1: new) and its role if that is new.

    Each conversation comes as ``4 * fault + role`` of its rows.
    """
    sizes = np.array([len(c) for c in conversations], np.int64)
    ends = np.cumsum(sizes + 1) - 1
    codes = np.concatenate([np.append(c, 0) for c in conversations]).astype(np.int64)
    cost, cheapest, target = _cheapest_arcs(codes, ends, sizes)
    first = 4 * (ends - sizes)
    plans = []
    for start, edits, nodes in zip(first, *least_paths(cheapest, target, first)):
        edits, nodes = edits[edits > 0], nodes[edits > 0]
        turns = edits != 1
        rows = np.where(edits == 2, -1, (nodes - start) // 4)[turns]
        roles = np.where(edits == 3, None, np.where(NEXT[nodes % 4] == USER, "user", "assistant"))[turns]
        plans.append((int(cost[start]), "".join(EDITS[edits]), rows.tolist(), roles.tolist()))
    return plans


def planned_edits(codes: Column) -> Column:
    """``plan_edits`` as a column over the codes of each conversation's rows."""
    @F.pandas_udf("struct<cost:long,audit:string,rows:array<int>,roles:array<string>>")
    def run(codes: pd.Series) -> pd.DataFrame:
        plans = np.empty(len(codes), object)
        digits = codes.map(lambda c: len(c).bit_length()).to_numpy()
        for d in np.unique(digits):  # conversations of about one length share their steps
            at = np.flatnonzero(digits == d)
            for i, plan in zip(at, plan_edits([codes.iloc[i] for i in at])):
                plans[i] = plan
        return pd.DataFrame(list(plans), columns=["cost", "audit", "rows", "roles"])
    return run(codes)


def role_code(role: Column) -> Column:
    """The state a role's initial stands for; 0 for roles that fit nowhere."""
    return F.when(role == "", 0).otherwise(F.position(F.substring(role, 1, 1), F.lit("sua")))


def find_faults(turns: DataFrame) -> DataFrame:
    """Rows of ``conv_id, turn, role, text`` with their ``place`` and first ``fault``, whether
    their role may not follow the one before (``illegal``), and whether they begin a turn number."""
    filled = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    in_order = Window.partitionBy("conv_id").orderBy(*order)
    last = F.regexp_extract("text", rf"({NOT_SPACE})[\x20\x09-\x0D]*\z", 1)
    before = F.lag(F.substring("role", 1, 1)).over(in_order)
    return filled.select(
        "conv_id", "turn", "role", "text", F.row_number().over(in_order).alias("place"),
        F.when(last == "", BLANK)
        .when(F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1, DUPLICATE)
        .when(~last.isin(".", "?", "!"), TRUNCATED).otherwise(SOUND).alias("fault"),
        (before.isNotNull() & ~F.concat(before, F.substring("role", 1, 1)).isin("su", "ua", "au")).alias("illegal"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(in_order))).alias("begins"))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: what was wrong with it, and its repaired turns.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate``,
    ``truncated`` and ``illegal`` count rows, ``cost`` and ``audit`` describe the
    edits, and ``repaired`` lists role and text of the turns that result.
    """
    share_package(turns.sparkSession)
    count = lambda fault: F.count_if(F.col("fault") == fault)
    whole = find_faults(turns).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("begins"), F.lit(0)).cast("long").alias("gaps"),
        count(BLANK).alias("blank"), count(DUPLICATE).alias("duplicate"), count(TRUNCATED).alias("truncated"),
        F.count_if("illegal").alias("illegal"),
        F.sort_array(F.collect_list(F.struct("place", "role", "text", (F.col("fault") * 4 + role_code(F.col("role")))
                                             .cast("int").alias("code")))).alias("turns"))
    planned = whole.withColumn("plan", planned_edits(F.col("turns.code")))
    kept = F.arrays_zip(F.col("plan.rows").alias("row"), F.col("plan.roles").alias("role"))
    repaired = F.transform(kept, lambda t: F.struct(
        F.coalesce(t["role"], F.get("turns", t["row"])["role"]).alias("role"),
        F.coalesce(F.get("turns", t["row"])["text"], F.lit("")).alias("text")))
    return planned.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal",
                          "plan.cost", "plan.audit", repaired.alias("repaired"))
