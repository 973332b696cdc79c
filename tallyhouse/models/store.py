"""Save and load fitted ML pipelines in the warehouse, alongside the tables."""

from pyspark.ml import PipelineModel

from tallyhouse.sources.warehouse import Warehouse


def _path(warehouse: Warehouse, name: str) -> str:
    return f"{warehouse.root}/models/{name}"


def save_model(warehouse: Warehouse, name: str, model: PipelineModel) -> None:
    model.write().overwrite().save(_path(warehouse, name))


def load_model(warehouse: Warehouse, name: str) -> PipelineModel:
    return PipelineModel.load(_path(warehouse, name))
