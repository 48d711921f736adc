"""DataFrame -> DataFrame building blocks: flatteners, the null gate, type-2
dimension maintenance, price-bar consolidation and audits."""
