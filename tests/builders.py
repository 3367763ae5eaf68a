"""Small invented inputs for the tests (made-up names and numbers, not real data)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from salesmart import schemas
from salesmart.sources.tables import Inputs


def line(file_name="f1.csv", line_no=1, txn_id=None, date_text="3/7/2021", cust="Acme Pharmacy",
         prod="Zolparin", qty=10, unitcost="2.50", country="Kenya", rep_id=7):
    return (file_name, line_no, txn_id if txn_id is not None else 1000 + line_no, date_text, cust, prod, qty,
            unitcost, country, rep_id)


def rep(rep_id=7, first="Ana", last="Okafor", territory="EMEA", phone="+1 555 0107", rate=0.1,
        hired="Jan 05 2015"):
    return (rep_id, first, last, territory, phone, rate, hired)


def inputs(spark: SparkSession, lines, reps=None, files=None, regions=None) -> Inputs:
    if files is None:
        names = sorted({r[0] for r in lines}) or ["f1.csv"]
        files = [(i + 1, n, dt.datetime(2024, 1, 1) + dt.timedelta(days=i)) for i, n in enumerate(names)]
    return Inputs(
        txn_rows=spark.createDataFrame(lines, schemas.TXN_ROWS),
        rep_roster=spark.createDataFrame(reps if reps is not None else [rep()], schemas.REP_ROSTER),
        file_manifest=spark.createDataFrame(files, schemas.FILE_MANIFEST),
        country_regions=spark.createDataFrame(regions or [("Kenya", "Africa")], schemas.COUNTRY_REGIONS),
    )
