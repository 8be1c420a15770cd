"""Jobs for the power-grid dataset: stations, the grids they head, and energy transfers between grids.

The export uses Spanish table and column names:

- ``estacion``: a station (``enombre``) with its transformer count (``transformadores``) and deliveries (``entregas``).
  A delivery has a producer (``pnombre``), an energy amount (``cantidad``) and, for nuclear producers, a reactor count
  (``numreactores``) and waste (``residuos``).
- ``red_distribucion``: a grid (``numred``) with its lines (``lineas``), its owning companies (``pertenece``) and the
  zones supplied by each of its substations, with their consumption (``distribuye``).
- ``envia_energia``: an energy transfer of ``volumen`` from grid ``numred_envia`` to grid ``numred_recibe``.
"""
