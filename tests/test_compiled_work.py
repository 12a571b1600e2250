"""Stored tables are made by code that the JVM can compile."""

from builders import event, events_df
from newsdesk.sources.tables import TableStore
from newsdesk.warehouse import Warehouse

LIMIT = "spark.sql.codegen.hugeMethodLimit"


def test_events_are_counted_and_written_in_short_methods(spark, scratch_dir, monkeypatch):
    events_df(spark, [event(user=f"u{k}") for k in range(3)]).write.parquet(f"{scratch_dir}/export")
    before, used = spark.conf.get(LIMIT), []
    for owner, name in ((type(spark.range(1)), "checkpoint"), (TableStore, "_prepared")):
        work = getattr(owner, name)
        monkeypatch.setattr(owner, name, lambda *args, _work=work, **more: used.append(int(spark.conf.get(LIMIT))) or _work(*args, **more))
    fact = Warehouse(spark, TableStore(spark, f"{scratch_dir}/tables"), f"{scratch_dir}/export").run("v2", "2026-12-31")
    assert fact.count() == 1 and len(used) >= 2 and set(used) == {8000}
    assert spark.conf.get(LIMIT) == before
