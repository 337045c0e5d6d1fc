"""Test the models on synthetic data with a known signal and against reference implementations."""

from __future__ import annotations

import itertools
import math
from dataclasses import replace
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import expr, lit

from riskmesh.ml import blocks, boosting
from riskmesh.ml.binning import to_bins, quantise
from riskmesh.ml.boosted import BoostedModel, _bins
from riskmesh.ml.boosting import BoostingSettings
from riskmesh.ml.encoding import CategoryEncoder, normalise_category, assign_fold
from riskmesh.ml.histograms import Histograms
from riskmesh.ml.linear import LinearModel
from riskmesh.ml.metrics import regression_metrics
from riskmesh.ml.split import IS_TRAIN, IS_VALIDATION, split_by_time
from riskmesh.ml.trees import Ensemble, Tree, compute_leaf_indices
from riskmesh.ml.tweedie import TweedieLoss
from riskmesh.operators import ordering
from riskmesh.operators.frames import create_small_dataframe
from riskmesh.sources.scratch import materialize
from tests.support import evaluate, setting

FEATURES = ("id", ["shift", "spot"], ["size", "noise", "constant"], "label")
SETTINGS = BoostingSettings(round_limit=60, rate=0.15)


@pytest.fixture(scope="module")
def planted(spark):
    """Synthetic data whose label depends on an XOR of two features, which no linear model fits."""
    rng, rows = np.random.default_rng(5), []
    for row_id in range(6000):
        shift = rng.choice(["day", "night"])
        size = rng.random()
        spot = rng.integers(200)
        mean = (6 if (shift == "night") != (size > 0.4) else 2) + (spot % 2)
        noise = None if row_id % 5 == 0 else rng.normal()
        day = date(2024, 1, 1) + timedelta(row_id // 40)
        rows.append(
            (row_id, day, shift, spot, size, noise, 1, 1.0 + rng.poisson(mean - 1))
        )
    schema = """id bigint, day date, shift string, spot int, size double, noise double,
        constant int, label double"""
    return materialize(
        split_by_time(
            create_small_dataframe(spark, rows, schema), "day", ["id"], "label"
        )
    )


@pytest.fixture(scope="module")
def fitted(planted):
    return BoostedModel.fit(planted, *FEATURES, SETTINGS)


def validation_metrics(model, planted):
    return regression_metrics(
        model.predict(planted.where(IS_VALIDATION)), "label", 4.5
    ).first()


@pytest.mark.parametrize(
    "size, trains", [(0, 0), (1, 0), (10, 8), (20, 17), (700, 595)]
)
def test_time_split_boundary_can_fall_within_a_day(spark, monkeypatch, size, trains):
    monkeypatch.setattr(ordering, "ROWS_FOR_ONE_TASK", 50)
    days = [None, date(2024, 1, 1), date(2024, 1, 2), date(2024, 1, 2)]
    rows = [(days[n % 4], f"c{n % 3}", n, float(n % 9 * n)) for n in range(size)]
    df = create_small_dataframe(
        spark, rows, "day date, cell string, id bigint, label double"
    )
    actual = split_by_time(df, "day", ["cell", "id"], "label").collect()
    actual.sort(key=lambda row: (row.day or date.min, row.cell, row.id))
    assert [row.subset for row in actual] == ["train"] * trains + ["validation"] * (
        size - trains
    )
    max_label = max((row.label for row in actual[:trains]), default=1)
    assert [row.weight for row in actual] == [
        max_label if i < trains and row.label > 0 else 1 for i, row in enumerate(actual)
    ]


def test_normalise_category(spark):
    values = ["6.0", "6.05", "a.0.0", None, "", "nan", "<NA>"]
    assert evaluate(spark, normalise_category("v"), values) == [
        "6",
        "6.05",
        "a.0",
        *["DESCONHECIDO"] * 4,
    ]


def test_target_encoding_does_not_leak_own_or_validation_labels(planted):
    def encode_row_7(label_expr: str):
        df = planted.withColumn("label", expr(label_expr))
        fold = assign_fold("id", 42)
        encoder = CategoryEncoder.fit(df, ["shift", "spot"], "label", fold)
        assert list(encoder.inline) == ["shift"]
        return encoder.apply(df.where("id = 7"), fold).select(encoder.outputs).first()

    baseline = encode_row_7("label")
    assert baseline == encode_row_7(f"if(id = 7 OR {IS_VALIDATION}, 1000, label)")
    assert baseline != encode_row_7("if(id < 50, 1000, label)")


def test_boosting_learns_interaction_missed_by_linear_model(planted, fitted, lake):
    LinearModel.fit(planted, *FEATURES).save(lake, "linear")
    linear = validation_metrics(LinearModel.load(lake, "linear"), planted)
    boosted = validation_metrics(fitted[0], planted)
    assert 0 < linear.r2 < 0.2 and boosted.r2 > 0.45
    assert boosted.mae == pytest.approx(min(fitted[1].validation_mae), abs=1e-9)


def test_model_is_independent_of_partitioning(planted, fitted, monkeypatch):
    monkeypatch.setattr(blocks, "_FAN_IN", 2)
    monkeypatch.setattr(blocks, "_ROWS_WORTH_A_TASK", 1000)
    monkeypatch.setattr(boosting, "_TREES_BETWEEN_REWRITES", 10)
    refitted, curve = BoostedModel.fit(
        materialize(planted.repartition(5)), *FEATURES, SETTINGS
    )
    assert refitted.ensemble == fitted[0].ensemble
    assert curve.validation_mae == fitted[1].validation_mae


def test_training_recovers_from_cache_eviction(spark, planted, fitted, monkeypatch):
    def evict_cache_and_call(*args, original=boosting.take_histograms):
        for rdd in list(spark.sparkContext._jsc.getPersistentRDDs().values()):
            rdd.unpersist()
        return original(*args)

    monkeypatch.setattr(boosting, "take_histograms", evict_cache_and_call)
    assert (
        BoostedModel.fit(planted, *FEATURES, SETTINGS)[0].ensemble == fitted[0].ensemble
    )


def test_checkpointing_margins_does_not_change_model(planted, fitted, monkeypatch):
    monkeypatch.setattr(blocks, "_REWRITES_BETWEEN_STORES", 1)
    assert (
        BoostedModel.fit(planted, *FEATURES, SETTINGS)[0].ensemble == fitted[0].ensemble
    )


def make_numbered_rows(spark, num_rows: int, num_partitions: int):
    columns = (
        "true AS trains",
        "double(id) AS label",
        "1D AS weight",
        "array(1D) AS inputs",
    )
    return spark.range(num_rows, numPartitions=num_partitions).selectExpr(*columns)


@pytest.mark.parametrize("splits", [1, 23])
def test_pass_runs_one_task_per_core_for_any_input_partitioning(
    spark, monkeypatch, splits
):
    monkeypatch.setattr(blocks, "_ROWS_WORTH_A_TASK", 1000)
    cores = spark.sparkContext.defaultParallelism

    def measure_partition(partition):
        num_rows = sum(len(block.label) for block in partition)
        return np.array([num_rows, 0 < num_rows < 100_000])

    with blocks.BlockTable(
        make_numbered_rows(spark, cores * 50_000, splits), 1
    ) as table:
        assert table.total(measure_partition, 2).tolist() == [cores * 50_000, cores]


def test_margins_are_updated_in_cache_without_leaking_rdds(spark, written):
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    initial_rdd_ids = set(get_cached_rdds())
    with blocks.BlockTable(make_numbered_rows(spark, 100, 2), 1) as table:
        for rewrites in (1, 2, 3):
            table.rewrite(lambda block: block._replace(margin=block.margin + 1))
            assert len(written) == 1
            total = table.total(
                lambda partition: sum(block.margin.sum() for block in partition), 1
            )
            assert (
                total == 100 * rewrites
                and len(set(get_cached_rdds()) - initial_rdd_ids) == 1
            )
    assert set(get_cached_rdds()) <= initial_rdd_ids


@pytest.mark.parametrize("depths", [[], [0], [5, 4, 3, 2, 1, 0], [10, 9, 2]])
def test_joint_histograms_match_per_tree_histograms(depths):
    rng = np.random.default_rng(7)
    bins = [64, 2, 5, 51, 3, 17, 2]
    codes = np.array([rng.integers(count, size=3000) for count in bins], np.uint8)
    terms = rng.integers(1000, size=(2, 3000)).astype(float)
    borders = [
        (feature, bin_id)
        for feature, count in enumerate(bins)
        for bin_id in range(count - 1)
    ]
    tree_splits = [
        [borders[k] for k in rng.permutation(len(borders))[:depth]] for depth in depths
    ]
    tree_splits += [splits[::-1] for splits in tree_splits[:1]]
    joint = Histograms(tree_splits, bins)
    joint.add(codes[:, :1000], terms[:, :1000])
    joint.add(codes[:, 1000:], terms[:, 1000:])

    leaf_offsets = np.cumsum([0, *(1 << len(splits) for splits in tree_splits)])
    expected = np.zeros((2, sum(bins), leaf_offsets[-1]))
    for splits, leaf_offset in zip(tree_splits, leaf_offsets):
        for term, feature in itertools.product(range(2), range(len(bins))):
            indices = (
                codes[feature] + sum(bins[:feature]),
                compute_leaf_indices(codes, splits) + leaf_offset,
            )
            np.add.at(expected[term], indices, terms[term])
    assert np.array_equal(joint.sums(), expected)


def test_many_splits_on_few_features_share_one_joint_histogram():
    splits = iter((feature, bin_id) for bin_id in range(5) for feature in range(3))
    tree_splits = [
        list(itertools.islice(splits, depth)) for depth in (5, 4, 3, 2, 1, 0)
    ]
    ((_, table),) = Histograms(tree_splits, [64, 64, 64])._tables
    assert len(table) == 6**3 * 3 * 64


def test_blocks_are_cached_as_plain_tuples(spark):
    with blocks.BlockTable(make_numbered_rows(spark, 100, 2), 1) as table:
        assert {type(block) for block in table._blocks.collect()} == {tuple}
        table.rewrite(lambda block: block._replace(margin=block.margin + 1))
        assert {type(block) for block in table._blocks.collect()} == {tuple}


@pytest.mark.parametrize(
    "value, size", [(200, 1), (256, 4), (0.5, 4), (0.1, 8), (1e60, 8)]
)
def test_binned_blocks_are_downcast_without_changing_loss_terms(value, size):
    values = np.array([0, 1, value], float)
    loss = TweedieLoss(1.6, 3)
    original = blocks.Block(
        True, np.array([[0, 4, 9]], np.uint16), values, values, np.ones(3)
    )
    binned = blocks.bin_block(original, [[0, 5]])
    assert binned.codes.tolist() == [[0, 1, 2]]
    assert binned.label.itemsize == binned.weight.itemsize == size
    expected = loss.scaling(original.margin) * [values * values, values]
    assert np.array_equal(
        loss.terms(binned.label, binned.weight, binned.margin), expected
    )


def training_arrays(model, planted):
    """Return the binned features, labels and weights of the training rows."""
    pdf = model.encoder.apply(
        planted.where(IS_TRAIN), assign_fold("id", SETTINGS.seed)
    ).toPandas()
    inputs = pa.array(list(pdf[model.encoder.outputs + model.numbers].to_numpy(float)))
    bins = to_bins(quantise(inputs, len(model.features)), model.ensemble.borders)
    return bins, pdf["label"].to_numpy(), pdf["weight"].to_numpy()


@pytest.mark.parametrize("trees_at_once", [1, SETTINGS.depth])
def test_every_split_maximises_gain(planted, trees_at_once):
    settings = replace(SETTINGS, round_limit=10, trees_at_once=trees_at_once)
    model, _ = BoostedModel.fit(planted, *FEATURES, settings)
    (bins, y, w), p, ensemble = (
        training_arrays(model, planted),
        settings.power,
        model.ensemble,
    )
    borders = [
        (f, b) for f, edges in enumerate(ensemble.borders) for b in range(len(edges))
    ]
    assert len(ensemble.trees) == 10
    levels = range(settings.depth)
    for (index, tree), level in itertools.product(enumerate(ensemble.trees), levels):
        pending_trees = 0 if trees_at_once == 1 else settings.depth - 1 - level
        mu = ensemble._replace(
            trees=ensemble.trees[: max(index - pending_trees, 0)]
        ).predict(bins)
        gradient = w * (mu ** (2 - p) - y * mu ** (1 - p))
        hessian = w * ((2 - p) * mu ** (2 - p) + (p - 1) * y * mu ** (1 - p))
        gains = {}
        for split in set(borders) - set(tree.splits[:level]):
            leaf = compute_leaf_indices(bins, [*tree.splits[:level], split])
            regularised_hessian = np.bincount(leaf, hessian) + settings.leaf_penalty
            gains[split] = (
                np.bincount(leaf, gradient) ** 2 / regularised_hessian
            ).sum()
        assert gains[tree.splits[level]] == pytest.approx(max(gains.values()), rel=1e-7)


def test_leaf_values_match_newton_step_over_all_training_rows(planted, fitted):
    model, curve = fitted
    (bins, y, w), p = training_arrays(model, planted), SETTINGS.power
    mu = np.full(len(y), np.average(y, weights=w))
    for tree, reported_deviance in zip(model.ensemble.trees, curve.train_deviance):
        leaf = compute_leaf_indices(bins, tree.splits)
        num_leaves = 2**SETTINGS.depth
        gradient = np.bincount(
            leaf, w * (mu ** (2 - p) - y * mu ** (1 - p)), num_leaves
        )
        hessian = np.bincount(
            leaf,
            w * ((2 - p) * mu ** (2 - p) + (p - 1) * y * mu ** (1 - p)),
            num_leaves,
        )
        step = -SETTINGS.rate * gradient / (hessian + SETTINGS.leaf_penalty)
        assert tree.values == pytest.approx(step, abs=1e-8)
        assert tree.rows == np.bincount(leaf, minlength=num_leaves).tolist()
        mu *= np.exp(step[leaf])
        loss = mu ** (2 - p) / (2 - p) - y * mu ** (1 - p) / (1 - p)
        deviance = loss + y ** (2 - p) / (1 - p) / (2 - p)
        assert reported_deviance == pytest.approx(2 * np.average(deviance, weights=w))


def test_early_stopping_respects_patience(planted):
    settings = BoostingSettings(patience=10, rate=0.5)
    model, curve = BoostedModel.fit(planted, *FEATURES, settings)
    assert (
        len(model.ensemble.trees)
        == curve.best_round
        == np.argmin(curve.validation_mae) + 1
    )
    assert (
        len(curve.validation_mae) == len(curve.train_deviance) == curve.best_round + 10
    )


def test_constant_labels_give_constant_predictions(planted):
    df = planted.where("id IN (0, 5999)").withColumn("label", lit(2.0))
    model, _ = BoostedModel.fit(df, *FEATURES, BoostingSettings(round_limit=3))
    for row in (
        model.explain(df)
        .select("prediction", "base_value", *model.shap_columns)
        .collect()
    ):
        assert row == pytest.approx((2.0, math.log(2.0), 0, 0, 0, 0, 0))
    assert LinearModel.fit(df, *FEATURES).predict(
        df
    ).first().prediction == pytest.approx(2.0)


def test_reloaded_model_explains_null_and_unseen_input(spark, fitted, lake):
    fitted[0].save(lake, "model")
    model = BoostedModel.load(lake, "model")
    edge_cases = [
        ("night", 3, 0.1, 0.0, 1),
        (None,) * 5,
        ("dusk", -1, math.inf, math.nan, 9),
    ]
    df = create_small_dataframe(
        spark,
        edge_cases,
        "shift string, spot int, size double, noise double, constant int",
    )
    for row, expected in zip(
        model.explain(df).collect(), fitted[0].predict(df).collect()
    ):
        assert 0 < row.prediction == expected.prediction < 20
        total = row.base_value + sum(row[name] for name in model.shap_columns)
        assert total == pytest.approx(math.log(row.prediction), abs=1e-9)
        assert row.shap_constant == 0


def test_small_batches_are_merged_in_order_for_scoring(monkeypatch):
    monkeypatch.setattr("riskmesh.ml.boosted._ROWS_SCORED_AT_ONCE", 5)
    inputs = pa.array([[float(i)] for i in range(15)])
    ensemble = Ensemble(quantise(inputs, 1).tolist(), 0.0, [])
    batches = list(
        _bins(ensemble, (inputs[start : start + 2] for start in range(0, 15, 2)))
    )
    assert [batch.shape[1] for batch in batches] == [6, 6, 3]
    assert np.hstack(batches).tolist() == [list(range(15))]
    assert not list(_bins(ensemble, []))


def test_scores_are_independent_of_batch_size(spark, planted, fitted, monkeypatch):
    def collect_scores():
        return [sorted(scorer(planted).collect()) for scorer in scorers]

    scorers = fitted[0].predict, fitted[0].explain
    expected = collect_scores()
    monkeypatch.setattr("riskmesh.ml.boosted._ROWS_SCORED_AT_ONCE", 700)
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "300"):
        assert collect_scores() == expected


@pytest.mark.parametrize("rows_at_once, lots", [(40_000, 1), (700, 7)])
def test_group_shap_sums_are_emitted_once_per_batch(
    spark, planted, fitted, monkeypatch, rows_at_once, lots
):
    monkeypatch.setattr("riskmesh.ml.boosted._ROWS_SCORED_AT_ONCE", rows_at_once)
    model = fitted[0]
    keys = ["town", "quarter"]
    names = "array(NULL, '', 'a', 'aa')"
    df = planted.coalesce(1).selectExpr(
        "*", f"{names}[int(id % 4)] AS town", f"{names}[spot % 4] AS quarter"
    )
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "300"):
        by_row, by_group = (
            explained.toArrow().sort_by("id").to_pandas()
            for explained in (model.explain(df), model.explain_groups(df, keys))
        )
    assert by_group.prediction.equals(by_row.prediction)
    assert set(by_group[model.shap_columns].count()) == {16 * lots}
    expected, actual = (
        explained.groupby(keys, dropna=False)[model.shap_columns].sum().to_numpy()
        for explained in (by_row, by_group)
    )
    assert actual == pytest.approx(expected, abs=1e-9)


def test_shapley_values_match_average_over_all_feature_permutations():
    rng = np.random.default_rng(2)
    splits = [(4, 1), (0, 3), (4, 5), (2, 0), (7, 2)]
    counts = rng.integers(0, 9, 32) * (np.arange(32) // 4 != 1)
    tree = Tree(splits, rng.normal(size=32).tolist(), counts.tolist())

    def expectation(
        leaf: int, known: tuple, low: int = 0, high: int = 32, level: int = 0
    ) -> float:
        if level == len(splits):
            return tree.values[low]
        mid = (low + high) // 2
        left = expectation(leaf, known, low, mid, level + 1)
        right = expectation(leaf, known, mid, high, level + 1)
        if splits[level][0] in known:
            return right if leaf >> (4 - level) & 1 else left
        p_right = (
            counts[mid:high].sum() / counts[low:high].sum()
            if counts[low:high].any()
            else 0.5
        )
        return left + p_right * (right - left)

    permutations = list(itertools.permutations([0, 2, 4, 7]))
    assert tree.mean() == pytest.approx(expectation(0, ()))
    for (feature, values), leaf in itertools.product(
        tree.shapley_values().items(), range(32)
    ):
        coalitions = [order[: order.index(feature)] for order in permutations]
        contributions = [
            expectation(leaf, (*known, feature)) - expectation(leaf, known)
            for known in coalitions
        ]
        assert values[leaf] == pytest.approx(np.mean(contributions))


def test_scoring_does_not_need_per_fold_encodings(planted, fitted, either_join):
    encoder = fitted[0].encoder
    df = planted.withColumn("spot", expr("nullif(spot + 5, 9)"))
    pruned_encoder = replace(encoder, table=encoder.table.drop("by_fold"))
    expected = encoder.apply(df, lit(len(encoder.priors) - 1))
    assert sorted(pruned_encoder.apply(df).collect()) == sorted(expected.collect())


@pytest.mark.parametrize("known", [["6", "a", "a.0", "DESCONHECIDO"], ["6", "a.0"]])
def test_inline_category_lookup_skips_per_row_normalisation(spark, capsys, known):
    texts = [
        "6",
        "6.0",
        "6.0.0",
        "a",
        "a.0",
        "a.0.0",
        None,
        "",
        ".0",
        "nan.0",
        "<NA>",
        "new",
    ]
    df = materialize(
        create_small_dataframe(spark, zip([*texts, "DESCONHECIDO.0"]), "v string")
    )
    inline = {category: [float(i)] * 6 for i, category in enumerate(known)}
    encoded = CategoryEncoder(["v"], None, [-1.0] * 6, {"v": inline}).apply(df)
    encoded.explain()
    assert "endswith" not in capsys.readouterr().out.lower()
    for category, value in encoded.select(
        normalise_category("v"), "_encoded_v"
    ).collect():
        assert value == (known.index(category) if category in known else -1)


def test_histogram_class_is_pickled_once_per_fit(planted, monkeypatch):
    def record_pickling(pickler, value, original=cloudpickle.Pickler.reducer_override):
        pickled.append(value is Histograms)
        return original(pickler, value)

    pickled = []
    monkeypatch.setattr(cloudpickle.Pickler, "reducer_override", record_pickling)
    BoostedModel.fit(planted, *FEATURES, replace(SETTINGS, round_limit=3))
    assert sum(pickled) == 1
