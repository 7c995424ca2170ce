"""Planned-giving scorecards and donor analytics on PySpark."""

from bequestry.charity import Charity
from bequestry.plans.bequest import bequest_scorecard
from bequestry.plans.scorecard import Scorecard
from bequestry.session import build_session
from bequestry.sources import DonorData

__all__ = ["Charity", "DonorData", "Scorecard", "bequest_scorecard", "build_session"]
