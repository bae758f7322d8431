"""Check that each fact joins to exactly one dimension member and surrogate keys are stable."""

from lakeprep import retail
from lakeprep.cli import main
from lakeprep.operators.members import SurrogateKeys
from lakeprep.operators.reshape import create_literal_df
from lakeprep.plans.clean import run_clean
from lakeprep.sources.zone import Zone
from tests.support import collect_sorted_rows, write_zone


def test_surrogate_keys_stay_unique_and_stable_when_new_ids_collide(spark, tmp_path):
    ids, previous_keys = [None], {}
    for new_ids in ([5, 0, 2**63 - 1, -(2**63)], [-1, -2], [-3], [], [-4, -5]):
        ids += new_ids
        df = create_literal_df(spark, zip(ids), "id bigint")
        keys = SurrogateKeys.assign(df, str(tmp_path / "keys"))
        assigned_keys = dict(df.select("id", keys.of("id")).collect())
        assert len(set(assigned_keys.values()) - {None}) == len(ids)
        assert previous_keys.items() <= assigned_keys.items()
        previous_keys = assigned_keys


def test_all_facts_join_and_rejected_dimension_rows_are_quarantined(
    spark, tmp_path, database
):
    raw_dir = write_zone(
        tmp_path / "raw",
        producto=[
            {"id_producto": 1, "concepto": "adapter"},
            {"id_producto": 1, "concepto": "cable", "tipo": "A/V"},
            {"id_producto": "01", "concepto": "cable", "tipo": "A/V"},
            {"id_producto": -1, "concepto": "voucher"},
            {"concepto": "lost"},
        ],
        compra=[
            {"idcompra": n, "idproducto": p} for n, p in enumerate([1, 1, 2, None, -1])
        ],
    )
    cleaned_dir = tmp_path / "cleaned"
    run_clean(spark, raw_dir, str(cleaned_dir), retail.TABLES)
    main(["model", str(cleaned_dir), database])

    joined_df = spark.sql(
        f"SELECT idcompra, concepto, origin, source_rows FROM {database}.fact_compra "
        f"JOIN {database}.dim_producto ON producto_key = member_key"
    )
    assert collect_sorted_rows(joined_df) == [
        (0, "cable", "stored", 3),
        (1, "cable", "stored", 3),
        (2, None, "inferred", 0),
        (3, None, "unknown", 0),
        (4, "voucher", "stored", 1),
    ]
    quarantine_df = Zone(spark, str(cleaned_dir / "_model" / "_quarantine")).read(
        "producto"
    )
    assert collect_sorted_rows(
        quarantine_df.select("concepto", "copies", "reason")
    ) == [
        ("adapter", 1, "repeated_id"),
        ("cable", 1, "repeated_id"),
        ("lost", 1, "no_id"),
    ]
