"""Continuous maintenance of the stores and reports while raw events stream in.

A file stream over the landing area (one ``received_date=YYYY-MM-DD`` folder per
arrival day) feeds ``foreachBatch`` handlers.  Each micro-batch writes its rows
into its own ``received_date=D/batch_id=N`` leaves of the store (dynamic
partition overwrite), so a batch replayed after a stop overwrites exactly what
its first attempt wrote: nothing is lost or counted twice, and no unbounded
streaming state is kept.  Reads list only the arrival-day folders a batch can
touch, so a batch's cost does not grow with the number of batches stored.  Reports are then
restated for the event days (and weeks) the batch can change, from the store.
The late-data rule judges each row against its own arrival day, so rows that
arrive after newer data are never dropped, unlike a watermark.
"""
