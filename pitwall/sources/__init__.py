"""Raw racing datasets: declared schemas, file scans and drop sources."""
from pitwall.sources.landing import DropFolders, DropSource, LandingTables, conform
from pitwall.sources.schemas import DATASETS, FACTS, SNAPSHOTS, RawDataset, dataset

__all__ = [
    "DATASETS", "FACTS", "SNAPSHOTS", "RawDataset", "dataset", "conform",
    "DropSource", "DropFolders", "LandingTables",
    
    
    
]
