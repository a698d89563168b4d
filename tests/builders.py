"""Small inputs built by the tests themselves. All team, referee and league names are made up."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

LOAD_TIME = dt.datetime(2024, 1, 1)

# A made-up league of four teams: both ends of the default season, the day after it, float
# scores, a blank score, a bad date, an all-blank line and a header with a dot.
MINI_LEAGUE_CSV = """Div,Season,Date,HomeTeam,AwayTeam,FTHG,FTAG,Referee,O>2.5
L1,2022/23,2022-08-05,Alba,Brio,2,0,R1,1.80
L1,2022/23,2022-08-06,Cova,Duna,1,1,R2,2.10
L1,2022/23,2022-08-13,Brio,Cova,3.0,1.0,,1.95
L1,2022/23,2022-09-03,Duna,Alba,1,0,R1,
L1,2022/23,2022-09-10,Alba,Cova,,,R2,1.70
L1,2022/23,2023-05-27,Brio,Duna,2,2,R3,2.05
L1,2022/23,2023-05-28,Cova,Alba,0,4,R1,1.60
L1,2022/23,not-a-date,Alba,Duna,5,0,R2,1.50
,,,,,,,,
"""


def write_csv_files(texts: dict[str, str]) -> list[str]:
    folder = tempfile.mkdtemp(prefix="fulltime-csv-")
    paths = []
    for name, text in texts.items():
        path = os.path.join(folder, name)
        with open(path, "w", encoding="utf-8") as handle:
            handle.write(text)
        paths.append(path)
    return paths


def raw_from_records(spark, records: list[dict], ingested_at: dt.datetime = LOAD_TIME, source: str = "CSV"):
    """Raw rows from payload dictionaries (values as given: text, numbers or None)."""
    rows = [(source, ingested_at, json.dumps(r, ensure_ascii=False)) for r in records]
    return spark.createDataFrame(rows, "source STRING, ingested_at TIMESTAMP_NTZ, payload STRING")


def match(home: str, away: str, hg, ag, date: str = "2022-09-01", div: str = "L1", season: str = "2022/23",
          referee: str = "R1") -> dict:
    return {"Div": div, "Season": season, "Date": date, "HomeTeam": home, "AwayTeam": away,
            "FTHG": hg, "FTAG": ag, "Referee": referee}
