"""Multi-step jobs that read, check and write: warehouse loads, feed landing and mart publishing."""
