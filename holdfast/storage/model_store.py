"""Model persistence. A run's models, scaler and best-model marker are committed atomically."""

from collections.abc import Sequence
from functools import partial

from holdfast.filesystem import HadoopPath
from holdfast.models.base import ChurnModel
from holdfast.models.forest import ForestModel
from holdfast.models.logistic import LogisticModel
from holdfast.models.scaling import Scaler
from holdfast.runtime import run_concurrently
from holdfast.storage.tables import RevisionLog

MODEL_CLASSES = {
    model_cls.name: model_cls for model_cls in (LogisticModel, ForestModel)
}


class ModelStore(RevisionLog):
    """Stores one directory per run, containing the scaler, each model by name and a ``best/<name>`` marker file."""

    def save(
        self, run_id: str, models: Sequence[ChurnModel], best_model: ChurnModel
    ) -> None:
        """Save models that share a scaler and mark ``best_model`` as the one to use for scoring."""
        with self.writing(run_id) as run_dir:
            save_actions = [
                partial(model.save, self.spark, f"{run_dir}/{model.name}")
                for model in models
            ]
            run_concurrently(
                self.spark,
                *save_actions,
                partial(best_model.scaler.save, self.spark, f"{run_dir}/scaler"),
            )
            HadoopPath(self.spark, f"{run_dir}/best/{best_model.name}").touch()

    def load(
        self, run_id: str | None = None, model_name: str | None = None
    ) -> ChurnModel:
        """Load a model with its scaler. Defaults to the best model of the latest run."""
        run_dir = self._run_folder(run_id)
        if model_name is None:
            [model_name] = HadoopPath(self.spark, f"{run_dir}/best").names()
        return MODEL_CLASSES[model_name].load(
            self.spark,
            f"{run_dir}/{model_name}",
            Scaler.load(self.spark, f"{run_dir}/scaler"),
        )

    def save_scaler(self, run_id: str, scaler: Scaler) -> None:
        """Save a scaler without a model."""
        with self.writing(run_id) as run_dir:
            scaler.save(self.spark, f"{run_dir}/scaler")

    def load_scaler(self, run_id: str | None = None) -> Scaler:
        """Load a run's scaler. Defaults to the latest run."""
        return Scaler.load(self.spark, f"{self._run_folder(run_id)}/scaler")

    def run_ids(self) -> list[str]:
        """Return the IDs of all saved runs, oldest first."""
        return sorted({revision.label for revision in self.live()})

    def _run_folder(self, run_id: str | None) -> str:
        revisions = self.labelled(run_id or max(self.run_ids(), default=""))
        if not revisions:
            raise FileNotFoundError(
                f"{self.path} holds nothing of {run_id or 'any run'}."
            )
        return revisions[-1].folder
