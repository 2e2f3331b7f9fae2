"""Harbor traffic and marine weather analytics on Spark.

The package turns landed broker topics, weather API responses, camera frames
and tracker output into harbor reports: decoded event archives, hourly
traffic, occupancy, weather-enriched ship events, sailing-suitability scores
and gate (entry/exit) events.  Every operator is a DataFrame -> DataFrame
function keyed by harbor ``location`` so that one job serves many harbors.

Layout:
  sources/    readers for landed tables and message decoding
  functions/  column expressions (time, geometry, rules, JSON)
  operators/  DataFrame operators (traffic, weather, zones, gate, model, vision)
  plans/      end-to-end jobs that read a folder of tables and return results
  streaming/  Structured Streaming versions of the jobs
"""

__version__ = "0.1.0"
