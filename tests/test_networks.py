"""Tests for the quantile network and for external pretrained networks."""

import numpy as np
import pytest

from tests.building import (
    ts_at,
    make_seasonal_load,
    create_df,
    make_hourly_rows,
    collect_values_by_time,
    collect_sorted_rows,
    write_parquet_file,
)
from tests.comparing import assert_same_rows
from wattloom.jobs.learned_forecasts import (
    compare_forecasters,
    evaluate_network,
    forecast_with_network,
    train_network,
)
from wattloom.models.network import QuantileNetwork, fit_network
from wattloom.schemas import HISTORY
from wattloom.sources.tables import VersionedTable


def make_noisy_series(num_series: int, hours: int) -> list[tuple]:
    rng = np.random.default_rng(0)
    rows = []
    for i in range(num_series):
        loads = np.array(make_seasonal_load(hours + i, rng.uniform(50, 5_000)))
        rows += make_hourly_rows(loads * rng.normal(1, 0.03, len(loads)), f"series {i}")
    return rows


def run_evaluation(spark, base_dir, rows):
    return evaluate_network(
        spark,
        write_parquet_file(base_dir, rows, HISTORY),
        f"{base_dir}/model",
        f"{base_dir}/out",
        str(base_dir),
    )


def test_holdout_forecast_is_accurate_and_interval_is_calibrated(spark, tmp_path):
    edge_case_rows = (
        make_hourly_rows([7.0] * 300, "stuck")
        + make_hourly_rows(range(215), "short")
        + make_hourly_rows([*range(300), None], "ends empty")
    )
    holdout_df = run_evaluation(
        spark, tmp_path, make_noisy_series(100, 400) + edge_case_rows
    )
    row_count, quantiles_ordered, coverage, relative_error = holdout_df.selectExpr(
        "count(*)",
        "bool_and(q10 <= q50 AND q50 <= q90)",
        "avg(int(actual BETWEEN q10 AND q90))",
        "avg(abs(q50 / actual - 1))",
    ).first()
    assert (row_count, quantiles_ordered) == (101 * 48, True)
    assert 0.7 < coverage < 0.9
    assert relative_error < 0.05
    assert collect_sorted_rows(
        VersionedTable.open(spark, f"{tmp_path}/skipped_series").read(), "series_id"
    ) == [("ends empty",), ("short",)]


def test_holdout_values_do_not_leak_into_forecasts(spark, tmp_path):
    loads = make_seasonal_load(600)
    original_df = run_evaluation(spark, tmp_path / "true", make_hourly_rows(loads))
    perturbed_df = run_evaluation(
        spark, tmp_path / "spoiled", make_hourly_rows(loads[:-48] + [0] * 48)
    )
    assert collect_sorted_rows(original_df, "ts", "step_no", "actual") == [
        (ts_at(552 + n), n + 1, loads[552 + n]) for n in range(48)
    ]
    assert_same_rows(original_df.drop("actual"), perturbed_df.drop("actual"))


def test_training_windows_count_once_regardless_of_block_size(spark, request):
    history_df = create_df(spark, make_noisy_series(3, 400), HISTORY)
    reference_network = fit_network(history_df)
    request.getfixturevalue("tiny_blocks")
    np.testing.assert_allclose(
        fit_network(history_df).output, reference_network.output, atol=1e-9
    )


def test_network_warns_and_falls_back_to_seasonal_naive_without_complete_window(
    spark, caplog
):
    network = fit_network(
        create_df(spark, make_hourly_rows([*range(200), None, *range(200)]), HISTORY)
    )
    assert network(np.arange(168.0)[None], np.array([0]))[0, :, 0].tolist() == list(
        range(48)
    )
    assert "learned nothing" in caplog.text


def test_saved_network_forecasts_unseen_series(spark, tmp_path):
    train_network(
        spark,
        write_parquet_file(tmp_path, make_noisy_series(10, 700), HISTORY, "seen"),
        f"{tmp_path}/model",
    )
    loads = make_seasonal_load(216, 123)
    paths = (
        write_parquet_file(tmp_path, make_hourly_rows(loads[:168]), HISTORY),
        f"{tmp_path}/model",
        f"{tmp_path}/predictions",
    )
    predicted = collect_values_by_time(
        forecast_with_network(spark, *paths, str(tmp_path), ts_at(168)).rows,
        "predicted_value",
    )
    origin = np.array([ts_at(168).timestamp() // 3_600])
    assert predicted == pytest.approx(
        QuantileNetwork.load(spark, paths[1])(np.array([loads[:168]]), origin)[0, :, 0]
    )
    assert predicted == pytest.approx(loads[168:], rel=0.1)


def _encode_protobuf_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode (field number, value) pairs as a protobuf message."""

    def encode_varint(number: int) -> bytes:
        return (
            bytes([number])
            if number < 128
            else bytes([128 | number % 128]) + encode_varint(number // 128)
        )

    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += encode_varint(8 * field_number) + encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                encode_varint(8 * field_number + 2)
                + encode_varint(len(payload))
                + payload
            )
    return encoded


def build_gather_onnx_model(indices: np.ndarray) -> bytes:
    """Build a synthetic ONNX model that returns the context values at ``indices``."""
    float_tensor = _encode_protobuf_message((1, _encode_protobuf_message((1, 1))))
    axis_attribute = _encode_protobuf_message((1, "axis"), (3, 1), (20, 2))
    gather_node = _encode_protobuf_message(
        (1, "context"),
        (1, "places"),
        (2, "quantiles"),
        (4, "Gather"),
        (5, axis_attribute),
    )
    initializer = _encode_protobuf_message(
        *[(1, size) for size in indices.shape],
        (2, 7),
        (8, "places"),
        (9, indices.tobytes()),
    )
    io_fields = [
        (field_number, _encode_protobuf_message((1, name), (2, float_tensor)))
        for field_number, name in ((11, "context"), (12, "quantiles"))
    ]
    return _encode_protobuf_message(
        (1, 8),
        (
            7,
            _encode_protobuf_message(
                (1, gather_node), (2, "test"), (5, initializer), *io_fields
            ),
        ),
        (8, _encode_protobuf_message((2, 13))),
    )


def test_onnx_network_runs_on_executors_and_quantiles_are_sorted(spark, tmp_path):
    (tmp_path / "network.onnx").write_bytes(
        build_gather_onnx_model(np.arange(48)[:, None] + np.array([100, 0, 50]))
    )
    paths = (
        write_parquet_file(tmp_path, make_hourly_rows(range(168)), HISTORY),
        f"{tmp_path}/network.onnx",
        f"{tmp_path}/predictions",
    )
    upserted = forecast_with_network(
        spark, *paths, str(tmp_path), ts_at(168), "gatherer"
    )
    assert collect_sorted_rows(
        upserted.rows, "ts", "q10", "predicted_value", "q90", "model_name"
    ) == [
        (ts_at(168 + step), step, step + 50, step + 100, "gatherer")
        for step in range(48)
    ]
    default_name_result = forecast_with_network(
        spark, *paths[:2], f"{tmp_path}/unnamed", str(tmp_path), ts_at(168)
    )
    assert collect_sorted_rows(
        default_name_result.rows.select("model_name").distinct()
    ) == [("network",)]


def test_clipped_values_are_counted_and_higher_limit_avoids_clipping(spark):
    level_shift_df = create_df(
        spark, make_hourly_rows([0.0, 1.0] * 84 + [100.0] * 48), HISTORY
    )
    default_network = fit_network(level_shift_df)
    high_limit_network = fit_network(level_shift_df, error_limit=1_000)
    assert (
        default_network.training_values,
        default_network.clipped_values,
        high_limit_network.clipped_values,
    ) == (48, 48, 0)
