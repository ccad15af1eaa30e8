"""Model registry for saving and loading models by name and version."""

import uuid
from collections.abc import Sequence

from pyspark.ml import PipelineModel

from shoplake.errors import UnknownModelError
from shoplake.ml.model import ChurnModel
from shoplake.sources.files import Location

MODEL_NAME = "churn"
MODEL_VERSION = "v1"


class ModelRegistry:
    """A file-based model registry.

    Each fitted model is written once to its own directory, and a version is a small JSON manifest
    that points to one. Repointing a version therefore never affects a job that is loading the
    previous model, and the model of every logged run stays available.
    """

    def __init__(self, home: Location, name: str = MODEL_NAME) -> None:
        self.name = name
        self._home = home / name

    def save(self, model: ChurnModel, version: str | None = None) -> str:
        """Save the model, register it as ``version`` if one is given, and return its path."""
        path = (self._home / "fitted" / uuid.uuid4().hex).path
        model.pipeline.save(path)
        if version:
            self.serve(version, path, model.features)
        return path

    def serve(self, version: str, path: str, features: Sequence[str]) -> None:
        """Point a version to a model written by ``save``, for either a promotion or a rollback."""
        model_dir = "fitted/" + path.rpartition("/")[2]
        manifest = {
            "name": self.name,
            "version": version,
            "features": features,
            "folder": model_dir,
        }
        self._document(version).write_json(manifest)

    def versions(self) -> list[str]:
        """List the registered versions."""
        file_names = (self._home / "versions").names()
        return [
            name.removesuffix(".json") for name in file_names if name.endswith(".json")
        ]

    def load(self, version: str = MODEL_VERSION) -> ChurnModel:
        """Load the model registered as ``version``."""
        manifest = self._document(version).read_json()
        if manifest is None:
            raise UnknownModelError(
                f"The model {self.name} has no version {version!r}, only {self.versions()}"
            )
        return ChurnModel(PipelineModel.load((self._home / manifest["folder"]).path))

    def _document(self, version: str) -> Location:
        return self._home / "versions" / f"{version}.json"
