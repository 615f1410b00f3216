"""River-flow naturalisation on Spark.

Estimates what daily river flows would have been without upstream water
abstraction: catchments are traced through the river network, flow series
are gap-filled or regressed from nearby recorders, metered usage is imputed
from peers and spread to days, and the upstream usage is added back to flow.
A side branch computes FAO-56 reference evapotranspiration at climate
stations and interpolates it to allocation zones.

Every public operator takes and returns Spark DataFrames; nothing is
collected to the driver except small control values (loop counters, pivot
column lists bounded by the requested-site list).
"""

__version__ = "0.1.0"
