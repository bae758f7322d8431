"""Tests that the models outperform simple baselines, including on held-out data.

All names, addresses and phone numbers are synthetic.
"""

import random
import string
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from lakeprep.models import demand
from lakeprep.models.text_labels import TextClassifier
from lakeprep.models.zones import cluster_points
from lakeprep.operators.reshape import create_literal_df
from lakeprep.plans import learning
from lakeprep.plans.clean_sql import CLEAN_VENTA
from lakeprep.retail import COUNTRY
from tests.support import collect_sorted_rows, run_sql, write_zone


def test_price_imputation_halves_mean_baseline_error(spark, medium_zone):
    result_df = learning.learned_price_imputation(spark, medium_zone)
    labelled = result_df.toPandas().dropna(subset="known_precio")
    means = labelled.groupby("idproducto").known_precio.transform("mean")
    baseline = (means / labelled.known_precio - 1).abs().median()
    assert (
        labelled.estimate / labelled.known_precio - 1
    ).abs().median() <= baseline / 2
    assert (
        result_df.schema["estimate"].metadata["held_out_median_relative_error"]
        <= baseline / 2
    )


def test_every_sale_gets_valid_consistent_price_estimate(spark, odd_zone):
    sales = learning.learned_price_imputation(spark, odd_zone).toPandas()
    assert np.isfinite(sales.estimate).all() and (sales.estimate > 0).all()
    assert (sales.groupby(["idproducto", "fecha"]).estimate.nunique() == 1).all()
    assert sales.precio.equals(sales.known_precio.fillna(sales.estimate))


def test_product_classifier_beats_majority_class_baseline(spark, medium_zone):
    result_df = learning.learned_product_type(spark, medium_zone)
    products = result_df.toPandas()
    labelled = products.dropna(subset="known_tipo")
    baseline = labelled.known_tipo.value_counts(normalize=True).max()
    assert (labelled.predicted_tipo == labelled.known_tipo).mean() > baseline + 0.2
    assert (
        result_df.schema["predicted_tipo"].metadata["held_out_accuracy"]
        > baseline + 0.2
    )
    assert products.predicted_tipo.isin(labelled.known_tipo).all()
    assert products.confidence.between(0, 1).all()


@pytest.mark.parametrize("types", [("cables", "mice"), ("cables", None), (None, None)])
def test_predictions_ignore_case_and_padding(spark, tmp_path, types):
    labelled = zip(["RED CABLE", "BLUE MOUSE"], types, strict=True)
    products = [*labelled, (" red cable ", None), ("???", " ")]
    zone = write_zone(
        tmp_path, producto=[{"concepto": c, "tipo": t} for c, t in products]
    )
    result_df = learning.learned_product_type(spark, zone)
    predicted = {
        row.concepto: (row.predicted_tipo, row.confidence)
        for row in result_df.collect()
    }
    assert len(predicted) == len(products)
    assert predicted[" red cable "] == predicted["RED CABLE"]
    assert predicted["RED CABLE"][0] == types[0]


def test_classifier_handles_high_cardinality_labels_and_tokens(spark_at_scale):
    df = spark_at_scale.range(4100).selectExpr(
        "'item' || id AS text", "'type' || id AS label"
    )
    assert TextClassifier.fit(df).accuracy(df) == 1


def test_geo_clusters_are_compact_and_centred(spark, medium_zone):
    customers = learning.cliente_geo_clusters(spark, medium_zone).toPandas()
    points = customers[["longitud", "latitud"]].to_numpy()
    clusters = customers.groupby("zone").mean()
    centroids = clusters[["centre_longitud", "centre_latitud"]].to_numpy()
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert list(clusters.index) == list(range(8))
    assert (squared_distances.argmin(axis=1) == customers.zone).all()
    assert (
        np.linalg.norm(clusters[["longitud", "latitud"]] - centroids, axis=1).max()
        <= 0.05
    )
    assert (
        squared_distances.min(axis=1).sum()
        <= ((points - points.mean(axis=0)) ** 2).sum() / 4
    )


@pytest.mark.parametrize("distinct", [3, 9])
def test_dense_points_form_as_many_clusters_as_possible(spark, distinct):
    dense_points = [(-60 + step * 1e-4, -35.0) for step in range(distinct)] * 2
    points_df = create_literal_df(
        spark, dense_points, "longitude double, latitude double"
    )
    cluster_ids = {row.zone for row in cluster_points(points_df, 8, COUNTRY).collect()}
    assert cluster_ids == set(range(min(distinct, 8)))


def test_forecast_beats_trailing_12_month_mean(spark, medium_zone):
    forecasts = learning.demand_forecast(spark, medium_zone).toPandas()
    holdout = forecasts.dropna(subset="actual_units")
    cutoff = f"DATE '{holdout.month.min()}'"
    baseline_sql = f"""
    SELECT idproducto, sum(if(fecha >= {cutoff} - INTERVAL 12 MONTH, cantidad, 0)) / 12 AS mean
    FROM ({CLEAN_VENTA})
    WHERE cantidad > 0 AND fecha < {cutoff} AND idproducto IS NOT NULL GROUP BY idproducto
    """
    joined = pd.merge(
        holdout, run_sql(baseline_sql, medium_zone).to_pandas(), how="outer"
    )
    assert joined.notna().all(axis=None)
    assert (forecasts.groupby("idproducto").month.nunique() == 6).all()
    assert (forecasts.forecast_units >= 0).all()
    errors = (
        joined[["forecast_units", "mean"]].sub(joined.actual_units, axis=0).pow(2).sum()
    )
    assert errors["forecast_units"] < errors["mean"]


def test_forecast_captures_seasonality_without_data_leakage(spark):
    def forecast(future_units):
        totals = {month: 30 if month % 12 == 1 else 10 for month in range(36)} | {
            37: future_units
        }
        sales = ((7, month, units) for month, units in totals.items())
        df = create_literal_df(spark, sales, "item int, month int, units int")
        return [
            units
            for _, _, units in collect_sorted_rows(demand.forecast(df, totals, 36, 3))
        ]

    assert forecast(1) == forecast(9000) == pytest.approx([10, 30, 10])


def test_forecast_extrapolates_trend_from_short_history():
    totals = {month: 100 + 10 * month for month in range(15)}
    assert demand.forecast_total_demand(totals, 12, 3) == pytest.approx(
        [220, 230, 240], rel=0.03
    )


def test_forecast_uses_seasonality_from_distant_history():
    totals = dict.fromkeys([*range(12, 24), *range(109, 120)], 10) | {24: 50}
    assert demand.forecast_total_demand(totals, 120, 1) == [50]


def test_rare_combination_of_common_values_has_highest_anomaly_score(
    either_spark, tmp_path
):
    def make_sale(sale_id, channel, lead_days, units=1):
        return {
            **{"idventa": sale_id, "idproducto": 1, "precio": 10, "cantidad": units},
            **{
                "idcanal": channel,
                "fecha": "2024-03-10",
                "fecha_entrega": f"2024-03-{10 + lead_days}",
            },
        }

    inliers = [make_sale(n, *((1, 0) if n % 2 else (2, 7))) for n in range(2, 400)]
    zone = write_zone(
        tmp_path,
        venta=[make_sale(0, 1, 7), make_sale(1, 1, 0, units=500), {}, *inliers],
    )
    scored = learning.venta_anomaly_scores(either_spark, zone).collect()
    assert len(scored) == 401
    assert [row.idventa for row in scored if row.anomaly_score > 1] == [0]


def test_linkage_matches_duplicates_with_typos_but_not_housemates(spark, tmp_path):
    rng = random.Random(10)

    def generate_word():
        return "".join(rng.choices(string.ascii_uppercase, k=7))

    def add_typo(person, field):
        i = rng.randrange(len(person[field]))
        return {**person, field: person[field][:i] + person[field][i + 1 :]}

    towns = [generate_word() for _ in range(12)]
    people = [
        {
            "nombre_y_apellido": f"{generate_word()} {generate_word()}",
            "domicilio": f"{generate_word()} {rng.randrange(9000)}",
            "telefono": f"555{rng.randrange(10**6):06}" if i % 3 else "5550000000",
            "localidad": rng.choice(towns),
            "edad": rng.randrange(18, 80),
        }
        for i in range(900)
    ]
    for housemate, resident in zip(people[800:830], people[830:860], strict=True):
        housemate.update(
            domicilio=resident["domicilio"], localidad=resident["localidad"]
        )
    fields = ["nombre_y_apellido", "domicilio", "telefono", "localidad"]
    duplicates = [
        add_typo(add_typo(people[n], fields[n % 4]), fields[n % 3]) for n in range(150)
    ]
    rows = [{"id": i, **person} for i, person in enumerate(people + duplicates)]

    pairs_df = learning.cliente_fuzzy_linkage(
        spark, write_zone(tmp_path, cliente=[*rows, {}])
    )
    matches = pairs_df.where("match_probability >= 0.5").collect()
    match_counts = Counter(
        row.idcliente_b - row.idcliente_a == len(people) for row in matches
    )
    assert match_counts[True] >= 0.97 * len(duplicates)
    assert match_counts[False] <= 0.02 * len(duplicates)
    assert all(row.person_id <= row.idcliente_a for row in matches)
