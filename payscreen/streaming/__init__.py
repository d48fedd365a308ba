"""Structured Streaming forms of the screening operators.

Stateless operators (decode, verdict, alert shapes) are the batch operators
applied to a streaming DataFrame.  Look-backs that batch code computes with
sorts become keyed state (``applyInPandasWithState``) on the stream; card
windows use Spark's watermarked window aggregate.
"""
