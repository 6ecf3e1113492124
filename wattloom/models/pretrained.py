"""Forecasters backed by pretrained networks, from this project or an external source."""

import os

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from wattloom.models.network import QuantileNetwork
from wattloom.operators.forecasting import BatchModel, Forecaster, make_batch_forecaster
from wattloom.sources import files


def onnx_forecaster(spark: SparkSession, path: str) -> Forecaster:
    """Run an ONNX network on the executors, which need ``onnxruntime``. Each executor fetches the file once.

    The network takes float32 contexts of shape ``(series, 168)``. Its first output holds the 10%, 50% and 90%
    quantiles, with shape ``(series, 48, 3)``. They are sorted to fix quantile crossing, and the median is the
    point forecast. The forecaster is named after the file.
    """
    spark.sparkContext.addFile(files.qualify_path(spark, path))
    file_name = os.path.basename(path)

    def load_model() -> BatchModel:
        import onnxruntime

        options = onnxruntime.SessionOptions()
        # Spark already runs one task per core.
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(
            SparkFiles.get(file_name), options, ["CPUExecutionProvider"]
        )

        def predict(contexts: np.ndarray, _: np.ndarray) -> np.ndarray:
            quantiles = session.run(
                None, {session.get_inputs()[0].name: contexts.astype(np.float32)}
            )[0]
            return np.sort(quantiles, axis=2)[..., [1, 0, 1, 2]]

        return predict

    return make_batch_forecaster(load_model, file_name.removesuffix(".onnx"))


def load_network(spark: SparkSession, path: str) -> Forecaster:
    """Load a forecaster from ``path``, either an ``.onnx`` file or a saved :class:`QuantileNetwork`."""
    return (
        onnx_forecaster(spark, path)
        if path.endswith(".onnx")
        else QuantileNetwork.load(spark, path).forecaster()
    )
