"""Structured Streaming over monthly trip files.

Monthly files arrive with drifting physical schemas, which one streaming
file source cannot read. Each file is therefore conformed once as it lands
(``landing.conform_landed_file``): read with the drift-tolerant batch reader,
converted to the target layout and published atomically into a conformed
folder. The streaming jobs read that folder as one stream with one schema and
keep their progress and state in checkpoints, so they survive restarts.
"""
