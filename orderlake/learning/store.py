"""Store fitted models in a layer, so that a model is replaced atomically like a table."""

import uuid

from pyspark.ml import PipelineModel

from orderlake.sources.layers import Layer


def publish_model(layer: Layer, model: PipelineModel) -> None:
    """Save ``model`` and publish it as the layer's current model."""
    relative_path = f"models/{uuid.uuid4().hex}"
    model.save(layer.path(relative_path))
    layer.draft().publish(model=relative_path)


def load_model(layer: Layer) -> PipelineModel:
    """Load the layer's current model."""
    return PipelineModel.load(layer.path(layer.snapshot().notes["model"]))
