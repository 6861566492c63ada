"""Parcel-shipment lane analytics on Apache Spark.

The library reads a shipment network (regions, the locations inside them and
orders that send packages between locations), routes every order to its pair
of regions and reports how weight moves over the network: per directed route,
per lane (unordered region pair), per region and per location.  It also parses
raw order text files, lists bad input, exports datasets, stores results and
generates seeded synthetic datasets.

Everything is expressed with DataFrame operations and built-in column
functions so that Catalyst plans the work and Tungsten runs it.
"""

from freightlanes.schema import Dataset

__all__ = ["Dataset"]
