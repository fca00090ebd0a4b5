"""Weekly retail demand forecasting on Spark."""

from shelfcast.settings import Horizon, SearchBudget, Settings, TreeSettings

__all__ = ["Horizon", "SearchBudget", "Settings", "TreeSettings"]
__version__ = "0.2.0"
