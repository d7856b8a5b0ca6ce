"""Raw tables loaded under their constraints, against loading them row by row."""

from __future__ import annotations

from pyspark.sql import functions as F

from paygrid.operators.quality import check_columns, check_foreign_keys, check_unique_keys
from paygrid.plans import jobs
from paygrid.sources.schemas import REFERENCES, STORED_TABLES, UNIQUE_KEYS, primary_key
from paygrid.sources.tables import Tables


def test_loaded_tables_keep_all_constraints_and_every_reject_breaks_one(spark, odd_dir, tmp_path):
    found = {(r["table_name"], r["row_id"]): r["reason"] for r in jobs.migrate_tables(spark, odd_dir, out_dir=str(tmp_path)).collect()}
    raw = Tables(spark, odd_dir)
    bad = {(r["table_name"], r["row_id"]) for r in check_columns(raw).collect()}
    bad |= {("pay_rules", r["rule_id"]) for r in jobs.load_pay_rules(spark, odd_dir).where("violation != 'UNKNOWN_PARENT'").collect()}
    loaded, used, expected = {t: {} for t in STORED_TABLES}, set(), {}
    for table in STORED_TABLES:
        key = primary_key(table)
        for row in sorted({r[key]: r for r in raw[table].collect()}.values(), key=lambda r: r[key]):
            own = [(name, *(row[c] or None for c in columns)) for name, (t, columns) in UNIQUE_KEYS.items() if t == table]
            parents = [(row[c], loaded[p], kind) for t, c, p, kind in REFERENCES if t == table and row[c] is not None]
            if (table, row[key]) in bad:
                expected[table, row[key]] = "BAD_VALUE"
            elif any(v not in there or kind and there[v]["rule_kind"] != kind for v, there, kind in parents):
                expected[table, row[key]] = "UNKNOWN_PARENT"
            elif used.intersection(own):
                expected[table, row[key]] = "DUPLICATE"
            else:
                loaded[table][row[key]] = row
                used.update(own)
    assert found == expected and len(set(found.values())) == 3
    left = Tables(spark, str(tmp_path), verify=False)
    assert {t: left[t].count() for t in STORED_TABLES} == {t: len(rows) for t, rows in loaded.items()}
    for broken in (check_columns(left), check_foreign_keys(left), check_unique_keys(left)):
        assert broken.isEmpty()
    quarantined = spark.read.parquet(f"{tmp_path}/quarantine/employees_rejected.parquet")
    assert quarantined.where(F.col("reason").isNull()).count() == 0 and quarantined.count() == sum(t == "employees" for t, _ in found)
