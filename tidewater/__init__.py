"""tidewater: batch analytics jobs on Spark DataFrames.

Five workloads live here, each as DataFrame-in, DataFrame-out operators plus
whole jobs that read tables from a folder:

* text: letter rarity and the rarity of the words around each word;
* flights: validation, activity counts and monthly delays of busy carriers
  and airports;
* routing: a delay profile of scheduled legs, two-hop itinerary
  recommendations and their backtest;
* music catalogue: catalogue statistics, genre hotness, clustering and the
  artist similarity graph;
* download prediction: linking sales to tracks, feature imputation and
  regression models.
"""

__version__ = "0.1.0"
