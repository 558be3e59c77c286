"""Tables maintained incrementally with Structured Streaming.

No table uses a watermark by default, so late data is never dropped. The history needed to process a late row is read
from stored tables when the lookup can be pruned to a few dates, and is otherwise kept in streaming state.
"""
