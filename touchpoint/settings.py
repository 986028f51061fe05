"""Per-game settings, and the validation that jobs run on them before starting."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from touchpoint.operators.sizing import broadcast_if_small

APP_PLATFORMS = ("android", "ios")


class SettingsError(ValueError):
    """Raised when a job is run for a game or platform that is not configured for it."""


@dataclass(frozen=True)
class GameSettings:
    """One row of the ``games`` table."""

    game_code: str
    android_app_id: str | None = None
    ios_app_id: str | None = None
    is_web: int = 0
    web_bundle_id: str | None = None
    connector: str | None = None

    def require_app_id(self, platform: str) -> str:
        if platform not in APP_PLATFORMS:
            raise SettingsError(f"platform {platform!r} is not one of {APP_PLATFORMS}")
        return self._require(f"{platform}_app_id")

    def require_connector(self) -> str:
        return self._require("connector")

    def missing(self) -> list[str]:
        """Return the names of unset settings that any of this game's jobs require."""
        required = ["android_app_id", "ios_app_id", "connector"]
        if self.is_web == 1:
            required.append("web_bundle_id")
        return [name for name in required if getattr(self, name) is None]

    def _require(self, name: str) -> str:
        value = getattr(self, name)
        if value is None:
            raise SettingsError(f"game {self.game_code!r} has no {name}")
        return value


def collect_game_settings(games: DataFrame) -> list[GameSettings]:
    """Collect all game settings to the driver. The config table has only one row per game."""
    return [GameSettings(**row.asDict()) for row in games.collect()]


def get_game_settings(games: DataFrame, game: str) -> GameSettings:
    row = games.filter(col("game_code") == game).first()
    if row is None:
        raise SettingsError(f"game {game!r} is not configured")
    return GameSettings(**row.asDict())


def filter_configured_games(df: DataFrame, games: DataFrame) -> DataFrame:
    """Keep the rows whose ``game_code`` is in ``games``."""
    return df.join(
        broadcast_if_small(games.select("game_code")), "game_code", "left_semi"
    )


def filter_web_games(games: DataFrame) -> DataFrame:
    return games.filter(col("is_web") == 1)
