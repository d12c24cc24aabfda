"""aislekit: retail basket analytics on Spark.

Raw grocery-order exports go through a raw ("bronze"), cleaned ("silver") and
feature ("gold") layer, and then into three analyses: RFM customer
segmentation, pairwise association rules for recommendations and bundles, and
gradient-boosted reorder prediction.  Every operator is a DataFrame -> DataFrame
function, so Catalyst plans the whole job and nothing runs on the driver.
"""

__version__ = "0.1.0"
