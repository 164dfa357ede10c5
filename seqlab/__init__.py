"""seqlab: sequencing-lab delivery analytics on Spark DataFrames.

The package rolls sequencing runs up into per-library yield, base-quality
rates and pass/fail verdicts, builds delivery reports for any number of
analysis groups in one Spark plan, and turns delivery manifests into ordered
raw-data transfer plans.  All work is expressed with built-in DataFrame
operations so Catalyst can push filters into the scans, prune columns and pick
join strategies at run time.
"""

__version__ = "0.1.0"
