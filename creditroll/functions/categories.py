"""Title categories. Categories may overlap, so each title maps to a list of them."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, concat, lit, when


@dataclass(frozen=True)
class Category:
    """A title category, with the name it is stored under and the profile flag it sets."""

    name: str
    flag: str
    column: str
    values: tuple[str | int, ...]

    @property
    def matches(self) -> Column:
        """Whether a typed title or credit is in the category; never null."""
        return coalesce(col(self.column).isin(*self.values), lit(False))


# The title types that count as television, and the six published categories.
TV_TYPES = (
    "tvEpisode",
    "tvSeries",
    "tvShort",
    "tvMiniSeries",
    "tvSpecial",
    "tvMovie",
    "tvPilot",
)
TV = Category("TV", "anyTV", "iType", TV_TYPES)
VIDEO_GAMES = Category("VideoGames", "anyGame", "iType", ("videoGame",))
SHORTS = Category("Shorts", "anyShort", "iType", ("short",))
VIDEOS = Category("Videos", "anyVideo", "iType", ("video",))
MOVIES = Category("Movies", "anyFilm", "iType", ("movie",))
ADULT = Category("isAdult", "anyAdult", "isAdult", (1,))
CATEGORIES = (TV, VIDEO_GAMES, SHORTS, VIDEOS, MOVIES, ADULT)


def category_names(categories: Sequence[Category] = CATEGORIES) -> Column:
    """Return the category names that match a typed title or credit, or an empty array if none match."""
    empty_array = array().cast("array<string>")
    return concat(
        *[
            when(c.matches, array(lit(c.name))).otherwise(empty_array)
            for c in categories
        ]
    )
