"""DataFrame-to-DataFrame building blocks of every job.

* :mod:`.items` - validation of listings into items, and rejected rows.
* :mod:`.views` - the recent, brand and color views and their variants.
* :mod:`.lookups` - the three questions over the views.
* :mod:`.reports` - feed-quality and monitoring reports.
* :mod:`.messages` - topic messages, decoding and quarantine.
* :mod:`.store` - the key-value store layout, store dumps and upserts.
* :mod:`.api` - bulk answers to a log of lookup requests.
"""
