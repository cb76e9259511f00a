"""voltwatch: battery-telemetry analytics for electric-vehicle fleets on Spark.

Every job is a DataFrame -> DataFrame function, so the same rule definitions
serve the daily batch jobs and the Structured Streaming jobs.

Layout:
  functions/  column expressions (clock, codes, sensor arrays, alarm catalogue)
  sources/    table readers, message decoding and sinks
  operators/  frame rules, sequence windows, debouncing, geolocation, trips
  plans/      complete jobs over a folder of tables, one function per report
  streaming/  continuous forms of the decode, alarm and cleaning jobs
"""

__version__ = "0.1.0"
