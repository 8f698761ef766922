"""Category ids to their labels."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# The fifteen category labels of the video lookup, keyed by category id text.
CATEGORY_LABELS = {
    "1": "Film & Animation",
    "2": "Autos & Vehicles",
    "10": "Music",
    "15": "Pets & Animals",
    "17": "Sports",
    "19": "Travel & Events",
    "20": "Gaming",
    "22": "People & Blogs",
    "23": "Comedy",
    "24": "Entertainment",
    "25": "News & Politics",
    "26": "How-to & Style",
    "27": "Education",
    "28": "Science & Technology",
    "29": "Nonprofits & Activism",
}

UNKNOWN = "Unknown"


def category_label(category_id: Column) -> Column:
    """Label of an exact category id text; ``Unknown`` for anything else or null."""
    mapping = F.create_map(*[F.lit(x) for x in chain.from_iterable(CATEGORY_LABELS.items())])
    return F.coalesce(F.try_element_at(mapping, category_id), F.lit(UNKNOWN))
