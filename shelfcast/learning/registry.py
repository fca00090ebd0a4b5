"""Model registry that stores demand model versions and tracks the current one."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from shelfcast.learning.model import DemandModel
from shelfcast.sources.folders import Folder

_SCORES_FILE = "scores.json"


class ModelRegistry:
    """Append-only store of versions and promotions, so readers never see a partially written model."""

    def __init__(self, folder: Folder) -> None:
        self._folder = folder

    def add(self, model: DemandModel, scores: Mapping[str, Any]) -> str:
        """Save ``model`` and its ``scores`` as a new, unpromoted version and return the version name."""
        folder = self._folder.next_version()
        model.save(folder)
        folder.write_record(_SCORES_FILE, dict(scores))
        return folder.name

    def scores(self, version: str) -> dict[str, Any] | None:
        """Return the scores saved with ``version``, or None if it was never fully saved."""
        return (self._folder / version).read_record(_SCORES_FILE)

    def promote(self, version: str) -> None:
        """Make a fully saved ``version`` the current one. Promote an older version to roll back."""
        if self.scores(version) is None:
            raise ValueError(f"{version} is not fully saved in {self._folder.path}")
        self._folder.write_record(
            f"promotion-{len(self._promotions()) + 1:06d}.json", {"version": version}
        )

    def current_version(self) -> str | None:
        """Return the most recently promoted version, or None if there is none."""
        promotions = self._promotions()
        return (
            self._folder.read_record(promotions[-1])["version"] if promotions else None
        )

    def current_folder(self) -> Folder:
        """Return the current model's folder, whose contents are immutable."""
        version = self.current_version()
        if version is None:
            raise FileNotFoundError(f"{self._folder.path} has no current model")
        return self._folder / version

    def current(self) -> DemandModel:
        """Load the current model."""
        return DemandModel.load(self.current_folder())

    def _promotions(self) -> list[str]:
        return self._folder.find("promotion-*.json")
