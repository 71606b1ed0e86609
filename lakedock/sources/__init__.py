"""Data sources and sinks."""

from pyspark import cloudpickle

from lakedock.sources import blobs, containers, members, pieces

# These modules run on executors. Pickle them by value so the package need not be installed there.
for _module in (blobs, containers, members, pieces):
    cloudpickle.register_pickle_by_value(_module)
