"""Feed decoders: landed payload lines to rows of a stored table.

Each decoder is a pure ``DataFrame -> DataFrame`` over landed lines
(feed, path, line_no, landed_at, line), so batch jobs and streams share it.
Bad text becomes NULL or drops its row; it never fails the job.
"""
