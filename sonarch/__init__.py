"""sonarch: a Spark-native pipeline for a music catalog and recommender.

The library ingests nested catalog JSON into flat track, artist and audio
feature tables and upserts them, tracks movement between ranked chart
snapshots, cleans and scales catalog features, reduces them with PCA or an
autoencoder, clusters them, and answers exact nearest-neighbour,
cosine-similarity and popularity re-ranking queries.  Every job is a
DataFrame, MLlib or Structured Streaming plan.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"


def _ship_by_value() -> None:
    # Functions of this package run inside Python workers (Arrow kernels,
    # training shards).  Pickling them by value means the workers do not need
    # the package on their path.
    import sys

    try:
        from pyspark import cloudpickle

        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except (ImportError, AttributeError, ValueError):
        pass


_ship_by_value()
