"""soundstage: a music-activity warehouse and its analytics on Spark.

Subpackages: ``sources`` (reading and checking raw deliveries), ``functions``
(column expressions), ``operators`` (generic DataFrame operators), ``plans``
(the star schema and the warehouse), ``jobs`` (one function per job, taking a
session and the folder of input tables) and ``streaming`` (Structured
Streaming jobs).
"""
