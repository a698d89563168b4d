"""The streaming queries. Each returns the started StreamingQuery.

Queries that keep totals current run in update mode: the state store holds the totals, a batch appends only
those it changed, and the function ``read_...`` beside the query gives the current result. Late rows change
their totals like any others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fulltime.functions.columns import half_up_ratio, month_start, safe_ratio
from fulltime.operators.league import rank_groups
from fulltime.operators.quality import payload_digest
from fulltime.operators.staging import stage_matches, typed_match_fields
from fulltime.operators.team_rows import in_range, team_matches

TOTALS_SCHEMA = "matches BIGINT, points BIGINT, goals_for BIGINT, goals_against BIGINT"

def _totals():
    return [
        F.count(F.lit(1)).alias("matches"),
        F.sum("points").cast("bigint").alias("points"),
        F.sum("goals_for").alias("goals_for"),
        F.sum("goals_against").alias("goals_against"),
    ]


_PAIRED_SCHEMA = "file_id BIGINT, line_no INT, text STRING, header STRING"
_HEADER_STATE_SCHEMA = "header STRING, pending STRING"


def _pair_lines_with_header(key, batches, state):
    """Per file: emit record lines together with the file's header line.

    The state keeps the header once seen, and the record lines that arrived before it (as JSON);
    those are released when the header comes. Lines are emitted batch by batch as they are read,
    so a very large file never has to be held in memory at once.
    """
    import json

    import pandas as pd

    file_id = key[0]
    header, pending = (state.get if state.exists else (None, "[]"))
    waiting = json.loads(pending)

    def paired(frame):
        return pd.DataFrame({"file_id": file_id, "line_no": frame["line_no"].astype("int32"),
                             "text": frame["text"], "header": header})

    for pdf in batches:
        first = pdf[pdf["line_no"] == 1]
        if header is None and len(first):
            header = first["text"].iloc[0]
        body = pdf[pdf["line_no"] > 1][["line_no", "text"]]
        if header is None:
            waiting.extend([int(n), t] for n, t in zip(body["line_no"], body["text"]))
            continue
        if waiting:
            yield paired(pd.DataFrame(waiting, columns=["line_no", "text"]))
            waiting = []
        if len(body):
            yield paired(body)
    state.update((header, json.dumps(waiting)))


COUNT_SCHEMA = ("team STRING, match_date DATE, opponent STRING, is_home BOOLEAN, goals_for BIGINT, "
                "goals_against BIGINT, points INT, copies BIGINT")
