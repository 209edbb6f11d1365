"""cobuy: item-to-item recommendations from marketplace orders, built on Spark.

The library turns order lines into "customers who bought this also bought" lists:

* ``cobuy.sources``   reading CSV exports, typed loads, folder ingest and table publishing;
* ``cobuy.operators`` DataFrame-to-DataFrame steps: popularity, purchase counts,
  co-purchase similarity, recommendation lists, matrix exports, profiles and checks;
* ``cobuy.functions`` column expressions shared by the operators (exact thresholds, cosine);
* ``cobuy.plans``     end-to-end jobs: the similarity build, the daily refresh, incremental upkeep;
* ``cobuy.streaming`` Structured Streaming jobs that keep counts current as files land.

Every operator is lazy and returns a DataFrame; only the jobs in ``cobuy.plans`` write.
"""

from cobuy.operators.popularity import (
    popular_products,
    product_popularity,
    restrict_to_popular,
    with_min_support,
)
from cobuy.operators.interactions import interaction_counts, order_lines, popular_cells
from cobuy.operators.similarity import (
    above_threshold,
    cosine_pairs,
    item_similarity,
    pair_statistics,
)
from cobuy.operators.recommend import recommend, recommend_all, recommend_lists

__all__ = [
    "above_threshold",
    "cosine_pairs",
    "interaction_counts",
    "item_similarity",
    "order_lines",
    "pair_statistics",
    "popular_cells",
    "popular_products",
    "product_popularity",
    "recommend",
    "recommend_all",
    "recommend_lists",
    "restrict_to_popular",
    "with_min_support",
]
