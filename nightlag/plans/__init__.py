"""Analyses implemented as DataFrame transformations.

On the valuation grid, a *phase* is a stress scenario, a *batch* or *slice* is one phase on one day, and
a *measurement* records the grid calls and CPU seconds of one instrument in a batch. In the scheduler,
a *job* depends on its *parents*, and a *target* or *root* is a job whose flow is to be analysed.
"""
