"""A check of the raw credit history before features are built from it."""

import math
from functools import reduce

from pyspark.sql import DataFrame

from riskloom.functions.sql import aggregate, literal, project, records
from riskloom.operators.history import (
    BUREAU_LOAN_ID,
    HistoryTables,
    distinct_loan_applicant_pairs,
)
from riskloom.operators.joins import join_totals
from riskloom.schema import ID

_NULL_ID = "CAST(NULL AS bigint)"
_APPLICANT_SOURCE = -1

# Adaptive execution sizes tasks by shuffled bytes. An id takes a few there, but some 200 with its counts.
APPLICANTS_PER_TASK = 200_000


def history_coverage(
    history: HistoryTables,
    applicants: DataFrame,
    applicants_per_task: int = APPLICANTS_PER_TASK,
) -> DataFrame:
    """Per history table: rows that reach none of the ``applicants``, and applicants not reached.

    All tables and the applicants meet in one aggregation by id, which stands in for six joins. Each
    brings one row per id, so no id is hot, and more applicants get more tasks rather than larger ones.
    """
    tables = vars(history)
    tallies = [_count_by_id(applicants, _APPLICANT_SOURCE)]
    for number, table in enumerate(tables.values()):
        if table is history.bureau_balances:
            tallies += _count_bureau_balances(history, applicants, number)
        else:
            tallies.append(_count_by_id(table, number))
    cores = applicants.sparkSession.sparkContext.defaultParallelism
    tasks = max(cores, math.ceil(applicants.count() / applicants_per_task))
    tallies = [tally.repartition(tasks, ID) for tally in tallies]

    counts = {"on_file": f"bool_or(source = {_APPLICANT_SOURCE})"}
    for number, name in enumerate(tables):
        counts[f"{name}_rows"] = f"sum(IF(source = {number}, own_rows, 0))"
        counts[name] = f"sum(IF(source = {number}, reach, 0))"
    report = records(
        {
            "table_name": literal(name),
            "total_rows": f"coalesce(sum({name}_rows), 0)",
            "unmatched_rows": f"coalesce(sum({name}) FILTER (WHERE NOT on_file), 0)",
            "applicants_with": f"count_if(on_file AND {name} > 0)",
            "applicants_without": f"count_if(on_file AND {name} = 0)",
            "most_rows": f"coalesce(max({name}) FILTER (WHERE on_file), 0)",
        }
        for name in tables
    )
    return aggregate(reduce(DataFrame.union, tallies), [ID], counts).selectExpr(report)


def _count_by_id(
    rows: DataFrame, source: int, own_rows: str = "count(*)", reach: str = "count(*)"
) -> DataFrame:
    """One row per id. ``own_rows`` counts towards a table's total, and ``reach`` towards the applicant."""
    return aggregate(
        rows, [ID], {"source": str(source), "own_rows": own_rows, "reach": reach}
    )


def _count_bureau_balances(
    history: HistoryTables, applicants: DataFrame, source: int
) -> list[DataFrame]:
    """A balance counts once in the total, but reaches every applicant that its loan is under."""
    balances = history.bureau_balances
    per_loan = aggregate(balances, [BUREAU_LOAN_ID], {"n": "count(*)"})
    # Bare ids compress so well that millions of them would pass for a small table and be broadcast.
    on_file = applicants.select(ID).distinct().hint("merge")
    owned = join_totals(
        distinct_loan_applicant_pairs(history.bureau_loans), on_file, ID
    )

    marks = project(balances, [BUREAU_LOAN_ID], {"n": "1L", "owned": "false"}).union(
        project(owned, [BUREAU_LOAN_ID], {"n": "0L", "owned": "true"})
    )
    loans = aggregate(
        marks,
        [BUREAU_LOAN_ID],
        {ID: _NULL_ID, "n": "sum(n)", "owned": "bool_or(owned)"},
    )
    return [
        _count_by_id(loans, source, own_rows="sum(n)", reach="sum(IF(owned, 0, n))"),
        _count_by_id(
            join_totals(owned, per_loan, BUREAU_LOAN_ID),
            source,
            own_rows="0L",
            reach="sum(n)",
        ),
    ]
